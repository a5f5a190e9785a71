"""Similarity join of documents on word shingles with partition-and-enumerate signatures.

Two sets whose Jaccard similarity reaches the threshold have sizes in the same or in neighbouring
size bands, and differ in at most k shingles, where k depends on the band alone. The shingle domain
is hashed into parts so that one part holds at most one difference, and each part into three
sub-parts, of which two then hold none. A signature is what a set has in two of three sub-parts, for
each part: similar sets always share one.

Documents that share a signature form candidate clusters. A cluster's shingle sets are compared
exactly where they meet; large clusters are dealt out in blocks, every pair of blocks once, and only
links that join groups leave a task. Equal sets stand for each other from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tripcast.llm import textscan
from tripcast.llm.components import connected_components, written

#: Shingles of a cluster that one block holds; two blocks meet in a task.
BLOCK_SHINGLES = 1_000_000
#: Bands of sets that begin at or below this many shingles keep every signature.
SMALL_SET = 50
_SUBPARTS = 3


def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of each band, and the most differences k between sets of a band and the one below."""
    firsts, differences, first = [], [], 1
    while not firsts or firsts[-1] <= largest or len(firsts) < 3:
        last = first * 100 // percent
        firsts.append(first)
        differences.append(2 * (100 - percent) * last // (100 + percent))
        first = last + 1
    last = first * 100 // percent
    return (np.array([*firsts, first]),
            np.array([*differences, 2 * (100 - percent) * last // (100 + percent)]))


def fingerprints(sets: textscan.ShingleSets) -> np.ndarray:
    """One number per set, the same for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(textscan.mix(sets.hashes), dtype=np.uint64)])
    return textscan.mix(sums[sets.bounds[1:]] - sums[sets.bounds[:-1]]
                        + sets.sizes.astype(np.uint64)).view(np.int64)


def signatures(sets: textscan.ShingleSets, percent: int, most_parts: int | None = None,
               least_shingles: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature) for every set of a slice.

    By default similar sets share a signature with certainty. ``most_parts`` signs only so many
    parts of a large set, and ``least_shingles`` leaves out signatures made of fewer shingles in bands
    above ``SMALL_SET``; a similar pair there is lost if no signature that remains is shared.
    """
    sizes, row, hashes = sets.sizes, sets.row, sets.hashes
    firsts, differences = size_bands(percent, int(sizes.max(initial=1)))
    own_band = np.searchsorted(firsts, sizes, "right") - 1
    spread, value = textscan.mix(hashes + np.uint64(0x5851F42D4C957F2D)), textscan.mix(hashes)
    result = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for step in (0, 1):
        band = np.maximum(own_band, 0) + step
        k = differences[band]
        parts = np.where((sizes > 0) & (k > 0), (k + 2) // 2, 0)
        signed = parts if most_parts is None else np.minimum(parts, most_parts)
        base = np.cumsum(signed) - signed
        part = ((spread >> np.uint64(34)) * parts[row].astype(np.uint64) >> np.uint64(30)
                ).astype(np.int64)
        use = part < signed[row]
        slot = ((base[row[use]] + part[use]) * _SUBPARTS
                + (spread[use] & np.uint64(0xFFFFFF)).astype(np.int64) % _SUBPARTS)
        sums = np.zeros(signed.sum() * _SUBPARTS, np.uint64)
        np.add.at(sums, slot, value[use])
        counts = np.bincount(slot, minlength=len(sums)).reshape(-1, _SUBPARTS)
        sums = sums.reshape(-1, _SUBPARTS)
        owner = np.repeat(np.arange(len(sizes)), signed)
        place = np.arange(len(owner)) - base[owner]
        for left_out in range(_SUBPARTS):
            first, second = [i for i in range(_SUBPARTS) if i != left_out]
            tag = (band[owner] << 32 | place * _SUBPARTS + left_out).astype(np.uint64)
            signature = textscan.mix(textscan.mix(sums[:, first] + tag) + sums[:, second])
            # Decided by the band, which similar sets have in common, not by the size of one set.
            strong = ((counts[:, first] + counts[:, second] >= least_shingles)
                      | (firsts[band[owner]] <= SMALL_SET))
            result.append((owner[strong], signature[strong]))
    return np.concatenate([r for r, _ in result]), np.concatenate([s for _, s in result])


def link_sets(group: np.ndarray, bounds: np.ndarray, hashes: np.ndarray,
              percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as places of sets) that join all sets of a group that similar sets connect.

    Walks each connected part once. A set is compared with all unvisited sets that share a shingle
    of the same group, by counting the shingles in common.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    keys = textscan.mix(hashes.astype(np.uint64) ^ textscan.mix(group.astype(np.uint64))[owner])
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(ordered)))
    run = np.empty(len(keys), np.int64)
    run[order] = np.cumsum(new) - 1
    members = owner[order]
    unvisited = np.ones(len(sizes), bool)
    links: list[tuple[np.ndarray, np.ndarray]] = []
    for seed in np.unique(members[np.repeat(lengths, lengths) > 1]):
        if not unvisited[seed]:
            continue
        unvisited[seed] = False
        queue = [seed]
        while queue:
            here = queue.pop()
            runs = run[bounds[here]:bounds[here + 1]]
            runs = runs[lengths[runs] > 1]
            many = lengths[runs]
            at = np.repeat(starts[runs] - np.cumsum(many) + many, many) + np.arange(many.sum())
            others = members[at]
            others, common = np.unique(others[unvisited[others]], return_counts=True)
            similar = others[100 * common >= percent * (sizes[here] + sizes[others] - common)]
            unvisited[similar] = False
            queue.extend(similar)
            links.append((np.full(len(similar), here), similar))
    if not links:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textscan.slices(batch.column(2)):
                sets = textscan.shingle_sets(part, width)
                rows = [c.slice(part.first, part.rows) for c in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays(
                    [*rows, pa.array(sets.sizes.astype(np.int64)),
                     pa.array(fingerprints(sets), mask=sets.sizes == 0)],
                    names=["id", "text_key", "n_shingles", "set_id"])
    return run


def _sign(width: int, percent: int, most_parts: int | None, least_shingles: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textscan.slices(batch.column(0)):
                sets = textscan.shingle_sets(part, width)
                ids = fingerprints(sets)
                # Copies of a text within the slice are signed once.
                first = np.zeros(part.rows, bool)
                first[np.unique(ids, return_index=True)[1]] = True
                row, found = signatures(sets, percent, most_parts, least_shingles)
                keep = first[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[keep].view(np.int64)), pa.array(ids[row[keep]])],
                    names=["signature", "set_id"])
    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textscan.slices(batch.column(1)):
                sets = textscan.shingle_sets(part, width)
                lists = pa.ListArray.from_arrays(pa.array(sets.bounds, pa.int32()),
                                                 pa.array(sets.hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), lists],
                    names=["set_id", "shingles"])
    return run


def _link_groups(percent: int):
    """Compare the sets of each group; rows arrive sorted by group."""
    def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        ids = table["set_id"].to_numpy()
        lists = table["shingles"].combine_chunks()
        bounds = lists.offsets.to_numpy()
        a, b = link_sets(table["group"].to_numpy(), bounds - bounds[0],
                         lists.flatten().to_numpy().view(np.uint64), percent)
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                group = batch.column(0).to_numpy()
                if size >= BLOCK_SHINGLES // 2:
                    # Enough is held: finish it at the first place where a new group begins.
                    last = held[-1].column(0)[-1].as_py()
                    cut = int(np.argmax(group != last)) if (group != last).any() else len(group)
                    if cut < len(group):
                        yield links([*held, batch.slice(0, cut)])
                        held, size, batch = [], 0, batch.slice(cut)
                held.append(batch)
                size += len(batch.column(2).flatten())
        if held:
            yield links(held)
    return run


def link_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   width: int = 3, percent: int = 90, most_parts: int | None = None,
                   least_shingles: int = 0) -> DataFrame:
    """Groups of documents that chains of similar texts connect.

    Two documents link when 100 * shared shingles >= ``percent`` * all their shingles. Returns a row
    per document: ``id``, ``text_key`` (hash of the text), ``n_shingles``, ``class_id`` (one for each
    group; null without words) and ``component_id``, the smallest id of the group. Null, empty and
    wordless texts stand alone. A null id never is the smallest, and a group without any id has a
    null ``component_id``. Repeated rows keep a row each. Extra columns are ignored.
    """
    chosen = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"),
                         F.col(text_column).alias("text"))
    schema = T.StructType([chosen.schema["id"], T.StructField("text_key", T.LongType()),
                           T.StructField("n_shingles", T.LongType()),
                           T.StructField("set_id", T.LongType())])
    described = written(chosen.mapInArrow(_describe(width), schema), "described-documents")

    # Sets next to each other under a signature, in order of their ids, chain its candidates.
    signed = chosen.select("text").mapInArrow(
        _sign(width, percent, most_parts, least_shingles), "signature long, set_id long")
    near = signed.selectExpr(
        "set_id AS a", "lag(set_id) OVER (PARTITION BY signature ORDER BY set_id) AS b")
    clusters = written(connected_components(near.where("b IS NOT NULL AND a != b"), "candidates"),
                       "candidate-clusters")

    sizes = described.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min(F.struct("id", "text_key")).alias("sample"), F.max("n_shingles").alias("n_shingles"))
    members = clusters.join(sizes, F.col("node") == F.col("set_id"))
    blocks = members.groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "root").select(
        "set_id", "root", "blocks", F.col("sample.id").alias("sample_id"),
        F.col("sample.text_key").alias("sample_key"),
        F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("block"))
    samples = chosen.join(members, chosen["id"].eqNullSafe(F.col("sample_id"))
                          & (chosen["text_key"] == F.col("sample_key"))).select("set_id", "text")
    sets = samples.mapInArrow(_shingles(width), "set_id long, shingles array<long>")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))
    groups = members.select("set_id", "root", "block", other.alias("other")).select(
        "set_id", F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other"))
        .alias("group"))
    dealt = (groups.join(sets, "set_id").select("group", "set_id", "shingles")
             .repartition("group").sortWithinPartitions("group", "set_id"))
    links = dealt.mapInArrow(_link_groups(percent), "a long, b long")

    roots = connected_components(links, "links")
    classes = described.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "id", "text_key", "n_shingles", F.coalesce("root", "set_id").alias("class_id"))
    smallest = classes.where("class_id IS NOT NULL").groupBy("class_id").agg(
        F.min("id").alias("smallest"))
    return classes.join(smallest, "class_id", "left").select(
        "id", "text_key", "n_shingles", "class_id",
        F.when(F.col("class_id").isNull(), F.col("id")).otherwise(F.col("smallest"))
        .alias("component_id"))


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  width: int = 5, percent: int = 80, most_parts: int | None = 24,
                  least_shingles: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Null, empty and wordless texts have no near copies and all stay. With the default signatures no
    similar pair is missed if its larger set has up to 58 shingles. Of simulated pairs just at the
    threshold, 5 in 333,333 were missed with 60 and 48 shingles, and none with larger sets of 74 to
    150 (over 130,000 pairs of each size), 250 (48,000) and 600 (20,000).
    """
    groups = link_documents(docs, id_column, text_column, width, percent, most_parts,
                            least_shingles)
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col("text_key"))
    kept = groups.where("class_id IS NOT NULL").groupBy("class_id").agg(F.min(order).alias("first"))
    kept = kept.select(F.col("first.id").alias("__id"), F.col("first.text_key").alias("__key"))
    alone = groups.where("class_id IS NULL").select("id", "text_key").distinct()
    keyed = docs.withColumn("__text_key", F.xxhash64(text_column))
    chosen = keyed.join(kept.union(alone), keyed[id_column].eqNullSafe(F.col("__id"))
                        & (F.col("__text_key") == F.col("__key")), "left_semi")
    wordless = ~F.coalesce(F.col(text_column).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # A kept row may itself be repeated: of rows with the same id and text, one stays.
    return chosen.withColumn("__copy", F.expr(
        f"row_number() OVER (PARTITION BY `{id_column}`, __text_key ORDER BY __text_key)")).where(
        (F.col("__copy") == 1) | wordless).drop("__copy", "__text_key")
