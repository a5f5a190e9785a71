"""Declared schemas of the delivery tables and the modelling table."""

from __future__ import annotations

from pyspark.sql import types as T

COURIERS = T.StructType([
    T.StructField("delivery_person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("hired_date", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

RESTAURANTS = T.StructType([
    T.StructField("restaurant_id", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("cuisine_type", T.StringType()),
    T.StructField("avg_preparation_time_min", T.DoubleType()),
])

FOOD_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("delivery_id", T.StringType()),
    T.StructField("restaurant_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_value", T.DoubleType()),
    T.StructField("items_count", T.LongType()),
])

DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.StringType()),
    T.StructField("delivery_person_id", T.LongType()),
    T.StructField("restaurant_area", T.StringType()),
    T.StructField("customer_area", T.StringType()),
    T.StructField("order_placed_at", T.TimestampNTZType()),
    T.StructField("delivery_time_min", T.DoubleType()),
    T.StructField("delivery_distance_km", T.DoubleType()),
    T.StructField("delivery_rating", T.DoubleType()),
    T.StructField("traffic_condition", T.StringType()),
    T.StructField("weather_condition", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

DELIVERY_TIMES = T.StructType([
    T.StructField("Order_ID", T.LongType()),
    T.StructField("Distance_km", T.DoubleType()),
    T.StructField("Weather", T.StringType()),
    T.StructField("Traffic_Level", T.StringType()),
    T.StructField("Time_of_Day", T.StringType()),
    T.StructField("Vehicle_Type", T.StringType()),
    T.StructField("Preparation_Time_min", T.LongType()),
    T.StructField("Courier_Experience_yrs", T.DoubleType()),
    T.StructField("Delivery_Time_min", T.LongType()),
])

ORDER_TIMES = T.StructType([
    T.StructField("Order_ID", T.LongType()),
    T.StructField("order_placed_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "couriers": COURIERS,
    "restaurants": RESTAURANTS,
    "food_orders": FOOD_ORDERS,
    "deliveries": DELIVERIES,
    "delivery_times": DELIVERY_TIMES,
}

# Roles of the modelling columns.
KEY = "Order_ID"
TARGET = "Delivery_Time_min"
NUMERIC_FEATURES = ["Distance_km", "Preparation_Time_min", "Courier_Experience_yrs"]
CATEGORICAL_FEATURES = ["Weather", "Traffic_Level", "Time_of_Day", "Vehicle_Type"]
# The seven model features in the order the exploratory study reports them.
STUDY_FEATURES = ["Distance_km", "Weather", "Traffic_Level", "Time_of_Day", "Vehicle_Type",
                  "Preparation_Time_min", "Courier_Experience_yrs"]
# Native (unencoded) feature order of the modelling table.
NATIVE_FEATURES = ["Distance_km", "Weather", "Traffic_Level", "Time_of_Day", "Vehicle_Type",
                   "Preparation_Time_min", "Courier_Experience_yrs"]
