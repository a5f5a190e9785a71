"""Jobs that clean, split and encode the modelling table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import features as FE
from tripcast.operators.ordered_encoding import ordered_target_encoding as encode_in_order
from tripcast.sources.schemas import CATEGORICAL_FEATURES, KEY, TARGET
from tripcast.sources.tables import read_delivery_times


@dataclass
class ModellingInputs:
    """The prepared rows, their split, and the encoding fitted on train rows."""

    prepared: DataFrame
    split: DataFrame
    encoding: FE.Encoding

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("dataset") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("dataset") == "test")

    def encoded(self) -> DataFrame:
        return FE.encoded_model_input(self.split, self.encoding)

    def native(self) -> DataFrame:
        return FE.native_categorical_input(self.split, self.encoding)


def modelling_inputs(spark: SparkSession, tables_dir: str) -> ModellingInputs:
    prepared = FE.prepare_data(read_delivery_times(spark, tables_dir))
    split = FE.train_test_split(prepared)
    encoding = FE.fit_encoding(split.where(F.col("dataset") == "train"))
    return ModellingInputs(prepared, split, encoding)


def prepared_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.prepare_data(read_delivery_times(spark, tables_dir))


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.train_test_split(prepared_rows(spark, tables_dir))


def filter_implausible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.filter_implausible(read_delivery_times(spark, tables_dir))


def prepare_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_rows(spark, tables_dir)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rows(spark, tables_dir)


def features_and_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.features_and_target(split_rows(spark, tables_dir))


def kfold_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = split_rows(spark, tables_dir).where(F.col("dataset") == "train")
    return FE.kfold_assign(train).select("Order_ID", "fold")


def native_categorical_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modelling_inputs(spark, tables_dir).native()


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = modelling_inputs(spark, tables_dir)
    return FE.one_hot_encode(m.split, m.encoding)


def mean_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = modelling_inputs(spark, tables_dir)
    return FE.mean_impute(m.split, m.encoding)


def min_max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = modelling_inputs(spark, tables_dir)
    return FE.min_max_scale(m.split, m.encoding)


def encoded_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modelling_inputs(spark, tables_dir).encoded()


def ordered_target_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories of train rows as mean delivery times of earlier rows, for models without leaks."""
    train = split_rows(spark, tables_dir).where(F.col("dataset") == "train")
    return encode_in_order(train, CATEGORICAL_FEATURES, TARGET, KEY, f"{FE.SPLIT_SEED}:order:")
