"""Near-duplicates by SimHash fingerprints, found exactly with vantage-point trees.

Hamming distance is a metric, so a fingerprint's distances to a few fixed vantage points bound
its distance to every other fingerprint: two that differ in at most r bits differ by at most r in
each of those distances. On 64 random bits such bounds prune almost nothing, since nearly all
distances lie close to 32. The trees therefore look at parts of the fingerprint. If the 64 bits
are cut into m bands and two fingerprints differ in at most k bits, at least m - k bands agree
completely. There is one tree per choice of m - k bands; in it the search radius is zero, so the
triangle bounds leave exactly one shard to visit and no boundary is overlapped. Within a shard
the pairs are checked on all 64 bits, with the distances to one more vantage point to skip pairs.

Equal fingerprints are merged first. A shard with very many fingerprints is cut into blocks, and
every pair of blocks is a task of its own. Tasks return spanning trees, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.components import connected_components
from spokewise.llm.rows import ROW_KEY, row_key
from spokewise.settings import shared_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints per shard aimed at, and at most in one block of a shard.
SHARD_ROWS = 4096
BLOCK_ROWS = 8192
# Vantage points per tree; with this many, few different band values share a shard.
VANTAGE_POINTS = 10


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Bitwise majority of the XXH64 hashes of all shingles, as a signed 64-bit number.

    Only A-Z are lower-cased and only ASCII white space separates words. A text with fewer words
    is one shingle; without any word the fingerprint is zero.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    windows = zip(*(tokens[i:] for i in range(min(words, len(tokens)))), strict=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, windows), repeat(HASH_SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at : at + 8192].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One small stored row per document: ``doc_id``, row key and ``fp``."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, words) for text in batch.pop("text")], np.int64)
            yield batch.astype({"doc_id": "Int64"}).assign(fp=prints)

    shared_dir(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("bigint"), row_key().alias(ROW_KEY), "text")
    return rows.mapInPandas(compute, f"doc_id bigint, {ROW_KEY} string, fp bigint").checkpoint()


def band_choices(distinct: int, max_bits: int) -> list[int]:
    """Masks of the bits on which each tree looks, with few enough fingerprints per shard."""
    bands = next(m for m in range(max_bits + 1, 65) if distinct >> (64 * (m - max_bits) // m) <= SHARD_ROWS or m == 64)
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(bands)]
    return [sum(chosen) for chosen in combinations(masks, bands - max_bits)]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def shards(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint once per tree, with the ``shard`` its distances to the vantage points lead to."""
    points = np.random.default_rng(7).integers(0, 1 << 64, VANTAGE_POINTS, dtype=np.uint64)

    def path(tree: int, mask: int):
        distances = [F.bit_count(F.col("fp").bitwiseXOR(F.lit(_signed(int(p)))).bitwiseAND(F.lit(_signed(mask)))) for p in points]
        return F.xxhash64(F.lit(tree), *distances)

    return prints.select("fp", F.explode(F.array(*(path(i, mask) for i, mask in enumerate(masks)))).alias("shard"))


def spanning_links(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` do.

    Pairs are taken within ``left``, or between ``left`` and ``right`` if that is given.
    """
    prints = left if right is None else np.concatenate([left, right])
    # Pairs whose distances to the first fingerprint differ by more than max_bits can't be close.
    distance = np.bitwise_count(prints ^ prints[0]).astype(np.int16)
    order = np.argsort(distance, kind="stable")
    prints, distance = prints[order], distance[order]
    side = order >= len(left) if right is not None else None
    reach = np.searchsorted(distance, distance + max_bits, side="right")
    label = np.arange(len(prints))
    for at in range(len(prints)):
        others = slice(at + 1, reach[at])
        near = np.bitwise_count(prints[others] ^ prints[at]) <= max_bits
        if side is not None:
            near &= side[others] != side[at]
        if near.any():
            joined = np.append(label[others][near], label[at])
            label[np.isin(label, joined)] = joined.min() if joined.min() != joined.max() else label[at]
    linked = label != np.arange(len(prints))
    return prints[linked], prints[label[linked]]


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a``, ``b`` between distinct fingerprints ``fp``, connecting all that differ in few bits."""
    keyed = shards(prints, band_choices(prints.count(), max_bits))
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")
    crowded = keyed.groupBy("shard").count().where(F.col("count") > BLOCK_ROWS).select("shard", blocks)
    dealt = keyed.join(crowded, "shard", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.hash("fp"), "blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = dealt.select("fp", "shard", "block", other).select(
        "fp", "shard", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )
    keys = ["shard", "first", "second"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            # All groups but the last are complete; that one may go on in the next batch.
            same = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
            begun = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            if begun or (held and (held[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()):
                yield find(pd.concat([*held, batch[:begun]]))
                held = []
            held.append(batch[begun:])
        if held:
            yield find(pd.concat(held))

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        prints, block = rows["fp"].to_numpy().view(np.uint64), rows["block"].to_numpy()
        columns = [rows[key].to_numpy() for key in keys]
        cuts = np.flatnonzero(reduce(np.logical_or, [c[1:] != c[:-1] for c in columns])) + 1 if len(rows) else []
        found = []
        for start, stop in zip([0, *cuts], [*cuts, len(rows)], strict=True):
            if stop - start > 1:
                group, first = prints[start:stop], block[start:stop] == columns[1][start]
                found.append(spanning_links(group, None, max_bits) if first.all() else spanning_links(group[first], group[~first], max_bits))
        a, b = (np.concatenate([np.empty(0, np.uint64), *side]).view(np.int64) for side in zip(*found, strict=True)) if found else ([], [])
        return pd.DataFrame({"a": a, "b": b}, dtype="int64")

    return paired.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(search, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (hex), ``component_id``, ``kept`` and its row key.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; a component
    is named by its smallest ``doc_id`` (null only if it has no other). One row of each component
    is kept: the one with that id, of several the one with the smallest row key. Identical rows
    share a row key and are all marked kept; ``keep_rows`` then keeps one of them.
    """
    rows = fingerprints(documents, words)
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY)).alias("best")
    prints = rows.groupBy("fp").agg(best).checkpoint()
    component = connected_components(links(prints.select("fp"), max_bits))
    members = prints.join(component, prints["fp"] == component["node"], "left").select("fp", "best", F.coalesce("component", "fp").alias("component"))
    chosen = members.groupBy("component").agg(F.min("best").alias("chosen"))
    named = members.join(chosen, "component").select("fp", "chosen")
    return rows.join(named, "fp").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("chosen.doc_id").alias("component_id"),
        (F.col(f"chosen.{ROW_KEY}") == F.col(ROW_KEY)).alias("kept"),
        ROW_KEY,
    )
