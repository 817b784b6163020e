"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

1. Each document gets its shingle set's size, an exact fingerprint of the set, and a signature that
   keeps both the smallest and the greatest value under every permutation, so that half the
   permutations give as many values. Bands of the signature are the keys candidates meet under.
2. Documents with equal sets form a class; from here on its smallest id stands for it.
3. Classes that share a band, directly or through others, form a family.
4. Every family's most crowded member is compared with all others. Those that it doesn't link to
   are compared with the whole family, in blocks that are tasks of their own. So a group of
   copies around an original costs as much as it has members, and no link is missed that
   shares a band.
5. The components of the confirmed links are the result.

With 32 bands of 5 values, two sets with a similarity of 0.8 share no band in 3 of a million cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import texts_of
from starloom.llm.components import connected_components
from starloom.llm.shingles import chunks, mix, shingle_hashes, shingle_sets
from starloom.session import ensure_checkpoint_dir

BANDS = 32
BAND_VALUES = 5
# Members of a family that one task compares with as many others.
BLOCK_MEMBERS = 512


def _multipliers() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 1 << 62, BANDS * BAND_VALUES // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of band keys for each non-empty run of hashes that begins at ``starts``."""
    values = np.empty((BANDS * BAND_VALUES, len(starts)), dtype=np.uint64)
    for i, multiplier in enumerate(_multipliers()):
        permuted = hashes * multiplier
        values[2 * i] = np.minimum.reduceat(permuted, starts)
        values[2 * i + 1] = np.maximum.reduceat(permuted, starts)
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], len(starts), axis=1)
    for i in range(BAND_VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[i::BAND_VALUES])
    return keys.T.view(np.int64)


def signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands); documents without words have a null key and no bands."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column("text").to_pylist()):
                hashes, offsets = shingle_hashes(texts, shingle_words)
                counts, keys = np.zeros(len(texts), dtype=np.int64), [None] * len(texts)
                full = np.flatnonzero(np.diff(offsets))
                for i in full:
                    distinct = np.unique(hashes[offsets[i]:offsets[i + 1]])
                    counts[i] = len(distinct)
                    keys[i] = np.array([distinct.sum(), mix(distinct).sum(), len(distinct)], dtype=np.uint64).tobytes()
                bands = [None] * len(texts)
                if len(full):
                    for i, row in zip(full, band_keys(hashes, offsets[full])):
                        bands[i] = row
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(counts), pa.array(keys, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return (texts_of(documents).select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(signed, "doc_id long, n_shingles long, set_key binary, bands array<long>"))


def _families(classes: DataFrame) -> DataFrame:
    """(doc_id, family, members, hub) of classes that may have a near-duplicate."""
    keyed = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    met = keyed.join(shared, "band").groupBy("doc_id", "first").agg(F.sum("n").alias("crowd")).checkpoint()
    family = connected_components(met.select("doc_id", "first"))
    crowds = met.groupBy("doc_id").agg(F.sum("crowd").alias("crowd"))
    members = family.join(crowds, family["node"] == crowds["doc_id"]).select("doc_id", F.col("component").alias("family"), "crowd")
    # The document that most others share bands with is the likeliest original.
    sizes = members.groupBy("family").agg(F.count("*").alias("members"), F.max(F.struct("crowd", (-F.col("doc_id")).alias("i"))).alias("top"))
    return (members.join(sizes, "family")
            .select("doc_id", "family", "members", (-F.col("top.i")).alias("hub")))


def confirmed_links(probes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between ``probes`` and ``members`` of the same family, both (family, doc_id, shingles).

    Both sides are dealt into blocks by a hash of the id, as many as the family's size asks for,
    and each pair of blocks is a group of its own.
    """
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")

    def sized(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("family").agg(F.count("*").alias("n")).select("family", blocks.alias(name))

    counts = sized(probes, "probe_blocks").join(sized(members, "member_blocks"), "family")

    def dealt(rows: DataFrame, own: str, other: str, probe: bool) -> DataFrame:
        return (rows.join(counts, "family")
                .withColumn(own, F.pmod(F.xxhash64("doc_id"), F.col(own + "_blocks")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other + "_blocks") - 1)))
                .select("family", "probe", "member", F.lit(probe).alias("asks"), "doc_id", "shingles"))

    def compared(table: pa.Table) -> pa.Table:
        ids, asks = table.column("doc_id").to_numpy(), table.column("asks").to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate(([0], np.cumsum(sizes)))
        distinct, number = np.unique(np.concatenate(sets), return_inverse=True)
        others = np.flatnonzero(~asks)
        at = np.concatenate([number[starts[i]:starts[i + 1]] for i in others]) if len(others) else number[:0]
        other_starts = np.concatenate(([0], np.cumsum(sizes[others])))[:-1]
        found_a, found_b = [], []
        for i in np.flatnonzero(asks) if len(others) else []:
            has = np.zeros(len(distinct), dtype=np.int64)
            has[number[starts[i]:starts[i + 1]]] = 1
            common = np.add.reduceat(has[at], other_starts)
            linked = others[(100 * common >= percent * (sizes[i] + sizes[others] - common)) & (ids[others] != ids[i])]
            found_a.append(np.full(len(linked), ids[i]))
            found_b.append(ids[linked])
        return pa.table({"a": np.concatenate([*found_a, ids[:0]]), "b": np.concatenate([*found_b, ids[:0]])})

    both = dealt(probes, "probe", "member", True).unionByName(dealt(members, "member", "probe", False))
    return both.groupBy("family", "probe", "member").applyInArrow(compared, "a long, b long")


def find(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicates: (doc_id, n_shingles, component_id, kept), one row for each row of ``documents``.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` per cent. ``component_id`` is the smallest id that a
    document reaches over links, its own included; ``kept`` says that it is its own. Null and
    empty texts and texts without words have no shingles and are linked with nothing. Repeated
    rows of one id get equal results. Rows without an id are never linked and always kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    signed = signatures(documents, shingle_words).checkpoint()
    classes = (signed.filter(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
               .groupBy("set_key").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
               .select("set_key", "first.doc_id", "first.bands").checkpoint())
    families = _families(classes).checkpoint()

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text").to_pylist(), shingle_words)]
            at = batch.schema.get_field_index("text")
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(sets, pa.binary())], [*batch.schema.names[:at], "shingles"])

    members = (texts_of(documents).join(families, "doc_id").select("doc_id", "family", "hub", "text")
               .mapInArrow(to_sets, "doc_id long, family long, hub long, shingles binary").checkpoint())
    is_hub = F.col("doc_id") == F.col("hub")
    around = confirmed_links(members.filter(is_hub), members.filter(~is_hub), percent).checkpoint()
    apart = members.filter(~is_hub).join(around, F.col("doc_id") == F.col("b"), "left_anti")
    between = confirmed_links(apart, members.filter(~is_hub), percent)
    components = connected_components(around.unionByName(between))
    of_class = (classes.join(components, F.col("doc_id") == F.col("node"), "left")
                .select("set_key", F.coalesce("component", "doc_id").alias("component")))
    result = signed.select("doc_id", "n_shingles", "set_key").join(of_class, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` that stay when one document of each group does.

    Repeated rows of one id leave one row; rows without an id all stay.
    """
    kept = find(documents, shingle_words, percent).filter("kept").select("doc_id").distinct()
    # The join and the removal of repeated ids share one shuffle.
    return documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(documents.filter(F.col("doc_id").isNull()))
