"""Removal of lines that nearly repeat an earlier line of the corpus.

An exact set-similarity join in DataFrame operations. A line is the set of its
words. Words are ordered by rarity, and two lines whose Jaccard similarity
reaches the threshold must share a word among the first few of each, so only
these prefixes are joined. Lengths, the positions of the shared word, a bitmap
of each set and the number of shared words rule out most of what meets there,
and the word sets themselves decide the rest.

Rarity comes from a table of word counts by hash, of fixed size, so ordering a
line takes no join. Exact copies are counted as one line throughout. A line that
matches one of a few early lines of its kind needs no further partner, which keeps
a large family of variants from being paired with itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.session import reliable, stored

#: Bytes in the table of word counts, and in the table of line hashes. The tables
#: are constants in the plan, which Spark also keeps as text, so they are small.
COUNT_CELLS, LINE_CELLS = 1 << 15, 1 << 17
#: Ways to tell the kind of a line by one of its words, and leaders of each kind.
TRAITS, LEADERS = ("low", "high", "mixed"), 8
#: Word hashes are ordered anew by flipping these bits.
FLIPPED = 0x5A5A5A5A5A5A5A5A
#: Bitmaps that together tell apart lines of one kind.
FINE = 8
#: Lines of so many different words get a second bitmap.
LONG = 100
#: Bits of a byte that can be read as an ASCII code.
BITS = 7


def _least_overlap(a: Column, b: Column, similarity: float) -> Column:
    """Words that sets of sizes ``a`` and ``b`` share at the threshold, at least."""
    return F.ceil((a + b) * F.lit(similarity / (1 + similarity)) - 1e-9)


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line, key`` of every line that holds a word."""
    known = docs.where(F.col("doc_id").isNotNull())
    lines = known.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.trim("line") != "").withColumn("key", F.xxhash64("line"))


def _words(line: Column) -> Column:
    return F.array_distinct(F.split(line, " "))


def _bit(number: Column) -> Column:
    """A 64-bit mask with the bit that the low end of ``number`` names."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int"))


def _parity(hashes: Column) -> Column:
    """64 bits, each telling whether an odd number of words has it.

    Two such bitmaps differ in no more bits than the sets differ in words. Unlike
    a bitmap of the words present, this one does not fill up on long lines.
    """
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(_bit(h)))


def _table(cells: DataFrame, size: int) -> Column:
    """A constant with one byte per cell, from rows (cell, byte); others are 0.

    At most ``size`` small numbers reach the driver, however large the input.
    """
    packed = cells.agg(F.collect_list(F.col("cell") * 256 + F.col("byte"))).first()[0]
    table = bytearray(size)
    for number in packed:
        table[number >> 8] = number & 255
    return F.lit(bytes(table))


def _byte(table: Column, cell: Column) -> Column:
    return F.ascii(F.substring(table, cell + 1, F.lit(1)).cast("string"))


def _word_counts(docs: DataFrame) -> Column:
    """How common words are, by hash cell, over all texts, in three steps per doubling."""
    words = docs.select(F.explode(F.split(F.translate("text", "\n", " "), " ")).alias("word"))
    cells = words.groupBy(_cell(F.xxhash64("word"), COUNT_CELLS).alias("cell")).agg(F.count("*").alias("n"))
    step = F.least(F.lit(127), F.round(F.log2(F.col("n") + 1) * 3)).cast("int")
    return _table(cells.select("cell", step.alias("byte")), COUNT_CELLS)


def _cell(key: Column, cells: int) -> Column:
    return F.pmod(key, F.lit(cells)).cast("int")


def _described(docs: DataFrame, similarity: float) -> DataFrame:
    """One row per distinct line: where it first stands, its size, bitmap and prefix."""
    counts = _word_counts(docs)
    hashed = _lines(docs).select(
        "key", F.struct("doc_id", "line_no").alias("first"), F.transform(_words(F.col("line")), lambda w: F.xxhash64(w)).alias("hashes")
    )
    ranked = F.transform(
        "hashes",
        lambda h: F.shiftleft(_byte(counts, _cell(h, COUNT_CELLS)).cast("long"), 32).bitwiseOR(F.shiftrightunsigned(h, 32)),
    )
    size = F.size("hashes")
    prefix = size - F.ceil(size * F.lit(similarity) - 1e-9).cast("int") + 1
    upper = F.filter("hashes", lambda h: h.bitwiseAND(64) != 0)
    described = hashed.select(
        "key", "first", size.alias("size"), _parity(F.col("hashes")).alias("bitmap"),
        F.when(size >= LONG, _parity(upper)).alias("half"),
        F.transform(F.slice(F.sort_array(ranked), 1, prefix), lambda w: F.shiftright(F.shiftleft(w, 32), 32).cast("int")).alias("prefix"),
        F.array_min("hashes").alias("low"), F.array_max("hashes").alias("high"),
        F.array_min(F.transform("hashes", lambda h: h.bitwiseXOR(F.lit(FLIPPED)))).alias("mixed"),
    )
    same = ["size", "bitmap", "half", "prefix", *TRAITS]
    once = described.groupBy("key").agg(F.min("first").alias("first"), *[F.first(c).alias(c) for c in same])
    return once.select("first.*", "key", *same)


def _close(similarity: float) -> Column:
    """Length and bitmap filters for a line ``x`` and an earlier line ``y``."""
    a, b = F.abs("x.size"), F.abs("y.size")
    differing = a + b - 2 * _least_overlap(a, b, similarity)
    same_text = F.col("y.doc_id") == F.col("x.doc_id")
    # Two long lines are told apart by 128 bits: those of one half of all words, and of the other.
    whole, half = (F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}")) for c in ("bitmap", "half"))
    halves = F.bit_count(half) + F.bit_count(half.bitwiseXOR(whole))
    return (
        ((F.col("y.doc_id") < F.col("x.doc_id")) | same_text & (F.col("y.line_no") < F.col("x.line_no")))
        & (F.least(a, b) >= F.greatest(a, b) * F.lit(similarity) - 1e-9)
        & (F.coalesce(halves, F.bit_count(whole)) <= differing)
    )


def _fine(line: Column) -> Column:
    """Parity bitmaps of a line's words, dealt into ``FINE`` parts by their hash."""
    hashes = F.transform(_words(line), lambda w: F.xxhash64(w))

    def part(number: int) -> Column:
        return F.filter(hashes, lambda h: F.shiftright(h, 6).bitwiseAND(FINE - 1) == number)

    return F.struct(*[_parity(part(i)).alias(f"part{i}") for i in range(FINE)])


def _finely_close(similarity: float) -> Column:
    """The bitmap filter again, for pairs of lines that both have fine bitmaps."""
    a, b = F.abs("x.size"), F.abs("y.size")
    bits = [F.bit_count(F.col(f"x.fine.part{i}").bitwiseXOR(F.col(f"y.fine.part{i}"))) for i in range(FINE)]
    return F.coalesce(reduce(Column.__add__, bits) <= a + b - 2 * _least_overlap(a, b, similarity), F.lit(True))


def _texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``key, line`` of all lines in ``pairs`` (key, other).

    Most other lines lack a bit in a fixed-size table of the keys asked for, and
    are left out before anything is shuffled.
    """
    asked = stored(pairs.select(F.explode(F.array("key", "other")).alias("key")).distinct())
    cell = _cell(F.shiftright("key", 20), LINE_CELLS)
    bit = _bit(F.pmod(F.shiftright("key", 40), F.lit(BITS))).cast("int")
    marks = _table(asked.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("byte")), LINE_CELLS)
    marked = _byte(marks, cell).bitwiseAND(bit) != 0
    lines = _lines(docs).where(marked).groupBy("key").agg(F.first("line").alias("line"))
    return lines.join(asked, "key", "left_semi")


def _verified(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """``key`` of each line in ``pairs`` (key, other) whose word set reaches the threshold."""
    both = pairs.join(words, "key").join(words.select(F.col("key").alias("other"), F.col("line").alias("other_line")), "other")
    mine, theirs = _words(F.col("line")), _words(F.col("other_line"))
    shared = F.size(F.array_intersect(mine, theirs))
    alike = shared >= (F.size(mine) + F.size(theirs) - shared) * F.lit(similarity) - 1e-9
    return both.where(alike).select("key").distinct()


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, line_no`` (from 0) of each line that an earlier line nearly equals.

    Earlier means a smaller ``doc_id``, or a smaller number in the same
    document. Lines without words never count, nor do rows with a null id.
    Rows that share an id are taken as one document.
    """
    lines = reliable(_described(docs, similarity))
    ends = F.col("x.key").alias("key"), F.col("y.key").alias("other")

    # First the leaders. Lines that share a trait are dealt into a few parts, and the
    # earliest of each part leads: a variant far from one leader is mostly near another.
    met = []
    for trait in TRAITS:
        first = F.struct("doc_id", "line_no", "key", "size", "bitmap", "half")
        parts = lines.groupBy(trait, F.pmod("key", F.lit(LEADERS)).alias("part")).agg(F.min(first).alias("first"), F.max(first).alias("last"))
        kinds = parts.groupBy(trait).agg(F.collect_list("first").alias("leaders"), F.max("last").alias("last"))
        leaders = kinds.where(F.col("last") > F.array_min("leaders")).select(trait, F.inline("leaders"))
        shared = F.col(f"x.{trait}") == F.col(f"y.{trait}")
        met.append(lines.alias("x").join(reliable(leaders).alias("y"), shared & _close(similarity)).select(*ends))
    pairs = stored(reduce(DataFrame.unionByName, met).distinct())
    words = stored(_texts(docs, pairs))
    settled = stored(_verified(pairs, words, similarity))

    # Then every line that is left, against all earlier lines. Both sides are one
    # table, shuffled once; a negative size marks a line that is settled. Lines near a
    # leader may have many others about them, so finer bitmaps tell them apart.
    near = words.select("key", _fine(F.col("line")).alias("fine")).join(settled.withColumn("settled", F.lit(True)), "key", "left")
    marked = lines.join(near, "key", "left")
    signed = F.when(F.col("settled"), -F.col("size")).otherwise(F.col("size")).alias("size")
    prefixes = marked.select("doc_id", "line_no", signed, "bitmap", "half", "fine", F.posexplode("prefix").alias("at", "word"))
    a, b = F.abs("x.size"), F.abs("y.size")
    reach = 1 + F.least(a - F.col("x.at") - 1, b - F.col("y.at") - 1) + F.least("x.at", "y.at")
    wanted = F.when(F.col("x.size") + 0 * F.col("y.size") > 0, _close(similarity) & (reach >= _least_overlap(a, b, similarity)) & _finely_close(similarity))
    shared = prefixes.alias("x").join(prefixes.alias("y"), (F.col("x.word") == F.col("y.word")) & wanted)
    # Sets this similar leave out so few words that their prefixes share several.
    least = _least_overlap(a, b, similarity) + 1 - F.ceil(F.greatest(a, b) * F.lit(similarity) - 1e-9)
    sides = {f"{side}_{c}": F.col(f"{side}.{c}") for side in "xy" for c in ("doc_id", "line_no")}
    met = shared.select(*[c.alias(name) for name, c in sides.items()], least.cast("int").alias("least"))
    met = met.groupBy(*sides).agg(F.count("*").alias("n"), F.first("least").alias("least")).where("n >= least")
    for side, name in (("x", "key"), ("y", "other")):
        met = met.join(lines.select(F.col("doc_id").alias(f"{side}_doc_id"), F.col("line_no").alias(f"{side}_line_no"), F.col("key").alias(name)), [f"{side}_doc_id", f"{side}_line_no"])
    pairs = stored(met.select("key", "other").distinct())
    found = stored(_verified(pairs, _texts(docs, pairs), similarity))

    gone = settled.unionByName(found).distinct().withColumn("gone", F.lit(True))
    fate = reliable(lines.select("key", F.struct("doc_id", "line_no").alias("first")).join(gone, "key", "left"))
    places = _lines(docs).select("key", "doc_id", "line_no").join(fate, "key")
    later = F.struct("doc_id", "line_no") > F.col("first")
    return places.where(later | F.col("gone")).select("doc_id", "line_no").distinct()


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the lines that nearly repeat an earlier one.

    Every row stays, if need be with an empty text; null texts stay null.
    Only ``text`` changes.
    """
    gone = repeated_lines(docs, similarity).groupBy(F.col("doc_id").alias("gone_id")).agg(F.collect_set("line_no").alias("gone_lines"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone_lines", i))
    text = F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(gone, docs["doc_id"] == F.col("gone_id"), "left")
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
