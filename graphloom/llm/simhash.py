"""Near-duplicate documents by SimHash, found over the anchors of a covering code.

A 64-bit fingerprint takes, bit by bit, the majority of its shingles' hashes.
Two fingerprints that differ in up to three bits have a half in which they
differ in at most one. Each half is covered by a perfect Hamming code: every
32-bit word lies within one bit of exactly one codeword (its 32nd bit is free).
The codewords are the anchors. A fingerprint is at home at the nearest anchor
and visits every anchor within the covering radius plus the threshold, two bits
in all. So any two linked fingerprints meet at the home of either, and only
fingerprints that meet are compared.

All of this runs over distinct fingerprints: exact copies never form pairs, and
a fingerprint has at most 2,080 others within two bits, so links grow in
proportion to the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.communities import connected_components
from graphloom.operators.graph import Graph
from graphloom.session import reliable

SEED = 42
HALF, FREE_BIT = 32, 31
#: Farthest fingerprints that two halves with one covered bit each can find.
MOST_BITS = 3


def fingerprint(text: str, words: int = 3) -> int:
    """Bits set in more than half of the hashes of the text's word shingles."""
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in zip(*(tokens[i:] for i in range(size)), strict=False)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    """SimHash of each text as a signed 64-bit integer; 0 for null and wordless texts.

    Words are what stands between ASCII white space, with A-Z in lower case.
    Repeated shingles count each time; a text of fewer words is one shingle.
    """

    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((fingerprint(t.as_py() or "", words) for t in texts), pa.int64())

    hashed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(hashed, "long")(text)


def anchor_offsets() -> list[list[int]]:
    """For each syndrome, the bit patterns that lead to the anchors within two bits.

    Bit i below the free one has the check column i + 1. The first pattern of
    each list leads to the nearest anchor.
    """
    free = 1 << FREE_BIT
    bit = lambda column: 1 << (column - 1) if column else 0
    offsets = []
    for syndrome in range(32):
        pairs = [bit(i) | bit(i ^ syndrome) for i in range(1, 32) if i < i ^ syndrome] if syndrome else []
        offsets.append([bit(syndrome), bit(syndrome) | free, *pairs])
    return offsets


def _with_anchors(prints: DataFrame) -> DataFrame:
    """``fp, part, visits``: the anchors near each half, the home first."""
    halves = prints.select("fp", F.posexplode(F.array(F.col("fp").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fp", HALF))).alias("part", "half"))
    columns = {k: sum(1 << (c - 1) for c in range(1, 32) if c >> k & 1) for k in range(5)}
    syndrome = sum(((F.bit_count(F.col("half").bitwiseAND(F.lit(mask))) % 2) * (1 << k) for k, mask in columns.items()), F.lit(0))
    table = F.array(*[F.lit(row).cast("array<bigint>") for row in anchor_offsets()])
    reached = F.transform(table[syndrome.cast("int")], lambda offset: F.col("half").bitwiseXOR(offset))
    return halves.select("fp", "part", reached.alias("visits"))


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``src < dst`` of distinct fingerprints in ``fp`` that differ in at most ``max_bits``."""
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be from 0 to {MOST_BITS}")
    placed = _with_anchors(prints)
    homes = placed.select("part", F.col("visits")[0].alias("anchor"), F.col("fp").alias("src"))
    visits = placed.select("part", F.explode("visits").alias("anchor"), F.col("fp").alias("dst"))
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits
    on = (homes["part"] == visits["part"]) & (homes["anchor"] == visits["anchor"]) & (F.col("src") < F.col("dst")) & near
    return homes.join(visits, on).select("src", "dst").distinct()


def near_duplicates(docs: DataFrame, max_bits: int = 2, words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; the component is named by the smallest id that links lead to, the
    document's own included. Repeated rows stay. Rows with a null id take part
    but cannot name a component; one of only such rows is null.
    """
    marked = reliable(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), words).alias("fp")))
    prints = reliable(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    found = reliable(links(prints.select("fp"), max_bits))
    linked = found.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    roots = connected_components(Graph(linked, found)).withColumnsRenamed({"id": "fp", "component": "root"})
    named = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = reliable(named.select("fp", "root").join(names, "root").select("fp", "component_id"))
    return marked.join(by_print, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, max_bits: int = 2, words: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest id.

    Rows with a null ``doc_id`` cannot stand for a group, and all of them stay.
    """
    groups = near_duplicates(docs, max_bits, words)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where(F.col("doc_id").isNull()))
