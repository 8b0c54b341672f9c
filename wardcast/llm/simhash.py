"""Near-duplicate detection using SimHash fingerprints and Hamming ball hashing.

Two fingerprints within a given Hamming distance share a variant at most half that distance (rounded up) from both.
Each distinct fingerprint is therefore exploded into its Hamming ball of that radius, and shuffling by variant
co-locates similar fingerprints. Bucket size is bounded by the ball size, so there are no hot keys.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.llm.batches import map_texts
from wardcast.llm.components import with_component_id
from wardcast.operators.skew import lookup_join
from wardcast.session import checkpoint, task_count

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
_SEED = 42
_VOTE_BATCH_SIZE = 1 << 16


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return one (doc_id, fingerprint, component_id) row per input row.

    `component_id` is the smallest id reachable through fingerprints that differ in at most `max_distance` bits. Texts
    with no words have fingerprint zero and are matched as usual. Duplicate rows are preserved. Rows with a null id are
    also matched but never supply the label, so a component containing only such rows has a null `component_id`.
    """
    fingerprints = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return _assign_components(fingerprints, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each `near_duplicates` component, preserving all columns.

    Null ids sort last, and a hash of the text breaks ties. Among rows with the same id and text, one is kept arbitrarily.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    ).alias("key")
    fingerprints = documents.select(
        "doc_id", row_key, fingerprint("text", shingle_words).alias("fingerprint")
    )
    retained_keys = (
        _assign_components(fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("key").alias("key"))
    )
    keyed = documents.select(row_key, F.struct("*").alias("row"))
    # Spark also applies the window group limit before the shuffle, and the join reuses that shuffle.
    deduped = keyed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ).filter("place = 1")
    return deduped.join(retained_keys, "key").select("row.*")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with too few words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def hash_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_simhash(text.lower().split(), shingle_words) for text in encoded],
            pa.int64(),
        )

    return map_texts(hash_batch, "long", text)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return verified (node, hub) edges that connect all distinct `node` values within `max_distance` bits of each other.

    Each bucket forms a star graph instead of all pairs: its hub is at most `max_distance // 2` bits from the variant,
    and therefore within range of every other member. A ball has 65 variants up to distance 2, and 2,081 up to 4.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("Ball hashing is practical only for distances from 0 to 4")
    radius = (max_distance + 1) // 2
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(64), size)
    ]
    exploded = fingerprints.select(
        "node",
        F.explode(F.lit(np.array(masks, np.uint64).view(np.int64))).alias("flipped"),
    )
    # Shuffle the bit mask instead of the fingerprint, because it compresses far better.
    variants = exploded.select(
        F.col("node").bitwiseXOR(F.col("flipped")).alias("variant"), "flipped"
    )
    node = F.col("variant").bitwiseXOR(F.col("flipped"))
    hub = F.min(F.when(F.bit_count("flipped") <= max_distance // 2, node)).over(
        Window.partitionBy("variant")
    )
    pairs = (
        variants.select(node.alias("node"), hub.alias("hub"))
        .filter(F.col("node") != F.col("hub"))
        .distinct()
    )
    return pairs.filter(
        F.bit_count(F.col("node").bitwiseXOR(F.col("hub"))) <= max_distance
    )


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    fingerprints = checkpoint(fingerprints)
    distinct = fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min("doc_id").alias("first_id")
    )
    # Repartition explicitly: AQE coalesces small partitions without knowing that each row explodes into a Hamming ball.
    nodes = checkpoint(
        distinct.repartition(task_count(fingerprints.sparkSession), "node")
    )
    components = with_component_id(nodes, find_hamming_edges(nodes, max_distance))
    lookup = components.select(
        F.col("node").alias("fingerprint"), "root", "component_id"
    )
    return lookup_join(fingerprints, lookup, ["fingerprint"])


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _VOTE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.int32)
        n_shingles = n_shingles + len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )
