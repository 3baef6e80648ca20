"""Phrases whose words stand together more often than chance would have it, over all texts of each language.

Most phrases are rare, and only frequent ones matter.  So the phrases of each length are first counted by a hash, in a
table with far fewer places than there are phrases: those of a place that stays below the threshold are all rare.  What
is left is then counted exactly, by its text.  The texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.hashes import STEP, mixed
from kiln.llm.tables import small_batches, stored, whole_text
from kiln.operators.ordering import top_n_per_group

#: Marks the end of a piece of text; no UTF-8 text holds this byte.
END = b"\xff"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
UPPER = bytes(range(65, 91))
LETTERS = bytes.maketrans(UPPER + PIECE_ENDS, UPPER.lower() + END * len(PIECE_ENDS))

#: Edge of a tile of pair counts, as a power of two, and the tiles along each side that may be counted by address.
TILE_BITS, TILES = 10, 64
#: Words of a block that are handled at once.
PART_WORDS = 1 << 19
#: Places of a table of counts, as powers of two: the fewest, the most, and how many of them are sent as one row.
LEAST_BITS, MOST_BITS, RANGE_BITS = 24, 27, 16
#: Bytes of counted phrases that a task holds to add up equal ones.
HELD_BYTES = 16 << 20


class Numbers(dict):
    """Numbers the words of a language as they come, continuing a count that all languages share."""

    def __init__(self, count: Iterator[int]):
        super().__init__({END: -1})
        self.count = count

    def __missing__(self, word: bytes) -> int:
        self[word] = number = next(self.count)
        return number


WORD = pa.struct([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])
BLOCK = pa.schema([("block", pa.int64()), ("vocabulary", pa.list_(WORD)), ("places", pa.binary())])


def _block(number: int, numbers: dict[str, Numbers], held: list[np.ndarray]) -> pa.RecordBatch:
    places = np.concatenate(held)
    counts = np.bincount(places[places >= 0], minlength=sum(len(own) - 1 for own in numbers.values()))
    # Languages come one after the other, so the words are put in the order of their numbers.
    order = np.argsort(np.concatenate([np.fromiter(own.values(), np.int64)[1:] for own in numbers.values()]))
    langs = pa.array([lang for lang, own in numbers.items() for _ in range(len(own) - 1)], pa.string())
    words = pa.array([word for own in numbers.values() for word in own if word != END], pa.binary()).cast(pa.string())
    rows = pa.StructArray.from_arrays([langs.take(pa.array(order)), words.take(pa.array(order)), pa.array(counts)], fields=list(WORD))
    vocabulary = pa.ListArray.from_arrays([0, len(rows)], rows)
    return pa.RecordBatch.from_arrays([pa.array([number]), vocabulary, pa.array([places.tobytes()], pa.binary())], schema=BLOCK)


def word_blocks(docs: DataFrame, block_words: int = 1 << 20) -> DataFrame:
    """The ``lang, text`` rows as blocks of about ``block_words`` words, or one text.

    Returns block, vocabulary (lang, word and count of each) and places: the position in the vocabulary of every word
    of the texts in order as 32-bit integers, with -1 where a piece ends.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        count, numbers, held, size = counter(), {}, [], 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                own = numbers.get(lang)
                if own is None:
                    own = numbers[lang] = Numbers(count)
                tokens = text.as_py().translate(LETTERS).replace(END, b" \xff ").split()
                tokens.append(END)
                held.append(np.fromiter(map(own.__getitem__, tokens), np.int32, len(tokens)))
                size += len(tokens)
                if size >= block_words:
                    yield _block(block, numbers, held)
                    block += 1
                    count, numbers, held, size = counter(), {}, [], 0
        if held:
            yield _block(block, numbers, held)

    return docs.mapInArrow(blocks, "block long, vocabulary array<struct<lang string, word string, n long>>, places binary")


def pair_numbers(left: np.ndarray, right: np.ndarray, ranked: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the distinct pairs by frequency: the number of each pair, the count and one position by number.

    Unless ``ranked``, the numbers follow the order of the pairs instead, as far as these are sparse.

    Both sides are numbered by frequency themselves, so the pairs of low numbers are many and fill their tile of the
    square of all pairs.  Such a tile is counted by direct address; the pairs of all other tiles are sorted.
    """
    numbers = np.empty(len(left), np.int64)
    counts, examples, found = [], [], 0
    rows, columns = (np.minimum(side >> TILE_BITS, TILES) for side in (left, right))
    tiles = rows * (TILES + 1) + columns
    dense = np.flatnonzero(np.bincount(tiles, minlength=(TILES + 1) ** 2) >= 1 << (2 * TILE_BITS - 4))
    sparse = np.ones(len(left), bool)
    for tile in dense.tolist():
        if tile // (TILES + 1) == TILES or tile % (TILES + 1) == TILES:
            continue
        at = np.flatnonzero(tiles == tile)
        sparse[at] = False
        cells = ((left[at] & (1 << TILE_BITS) - 1) << TILE_BITS) + (right[at] & (1 << TILE_BITS) - 1)
        filled = np.bincount(cells, minlength=1 << 2 * TILE_BITS)
        used = np.flatnonzero(filled)
        example = np.zeros_like(filled)
        example[cells] = at
        number = np.zeros_like(filled)
        number[used] = np.arange(found, found + len(used))
        numbers[at] = number[cells]
        counts.append(filled[used])
        examples.append(example[used])
        found += len(used)
    at = np.flatnonzero(sparse)
    _, first, inverse, n = np.unique(left[at] << 32 | right[at], return_index=True, return_inverse=True, return_counts=True)
    numbers[at] = inverse + found
    counts, examples = np.concatenate([*counts, n]), np.concatenate([*examples, at[first]])
    if not ranked:
        return numbers, counts, examples
    order = np.argsort(-counts, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank[numbers], counts[order], examples[order]


def table_bits(words: int) -> int:
    """The size of the tables of counts for so many words, as a power of two.

    About 16 words share a place, up to the largest table.  Beyond that more rare phrases are counted in vain.
    """
    return min(max((words >> 4).bit_length(), LEAST_BITS), MOST_BITS)


def likely_phrases(
    words: np.ndarray, hashes: np.ndarray, tables: list[np.ndarray], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where phrases begin that may be frequent, and the place of each in the table of its length.

    Comes once for each length from one word on, one length further than there are ``tables``.  These hold a bit for
    each place that is frequent.  A phrase is as rare as its beginning and its end at least, so both must be likely.
    """
    starts = np.flatnonzero(words >= 0)
    value = mixed(hashes[words[starts]])
    for length in range(1, len(tables) + 2):
        place = (value >> np.uint64(64 - bits)).astype(np.int64)
        yield starts, place
        if length > len(tables):
            return
        passed = tables[length - 1][place >> 3] >> (place & 7) & 1 == 1
        likely = np.zeros(len(words) + 1, bool)
        likely[starts[passed]] = True
        passed &= likely[starts + 1]
        starts = starts[passed]
        # The end of a longer phrase is likely, so its last word is no end of a piece.
        value = mixed(value[passed] * STEP + hashes[words[starts + length]])


def _parts(places: pa.Scalar, overlap: int) -> Iterator[np.ndarray]:
    """Some words of a block at a time, followed by those of phrases that begin among them."""
    words = np.frombuffer(places.as_buffer(), np.int32)
    for at in range(0, len(words), PART_WORDS):
        yield words[at : at + PART_WORDS + overlap].astype(np.int64)


def frequent_places(hashed: DataFrame, tables: list[np.ndarray], bits: int, least: int) -> np.ndarray:
    """The table of the next length: a bit for each place on which ``least`` phrases or more fall, repeats included."""
    kind = np.min_scalar_type(least)
    size = 1 << RANGE_BITS

    def added(table: np.ndarray, more: np.ndarray) -> np.ndarray:
        # Counts stop at the threshold, which keeps them small and tells as much.
        return np.minimum(table.astype(np.int64) + more, least).astype(kind)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << bits, kind)
        for batch in batches:
            for places, hashes in zip(batch["places"], batch["hashes"]):
                hashes = hashes.values.to_numpy().view(np.uint64)
                for words in _parts(places, len(tables)):
                    *_, (starts, place) = likely_phrases(words, hashes, tables, bits)
                    found, n = np.unique(place[starts < PART_WORDS], return_counts=True)
                    table[found] = added(table[found], n)
        for number, counts in enumerate(table.reshape(-1, size)):
            if counts.any():
                packed = pa.compress(counts.tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([packed], pa.binary())], ["range", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, packed in zip(batch["range"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(pa.decompress(packed.as_buffer(), size * kind.itemsize, "zstd"), kind)
                ranges[number] = added(ranges[number], counts) if number in ranges else counts
        for number, counts in ranges.items():
            frequent = np.packbits(counts >= least, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([frequent], pa.binary())], ["range", "frequent"])

    counted = hashed.select("places", "hashes").mapInArrow(count, "range long, counts binary")
    table = np.zeros((1 << bits - RANGE_BITS, size >> 3), np.uint8)
    for row in counted.repartition("range").mapInArrow(add, "range long, frequent binary").collect():
        table[row["range"]] = np.frombuffer(row["frequent"], np.uint8)
    return table.ravel()


def _distinct(words: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """One start of each phrase of ``length`` words, and how many of the ``starts`` have it."""
    numbers = words[starts]
    if length == 1:
        _, examples, counts = np.unique(numbers, return_index=True, return_counts=True)
    for i in range(1, length):
        numbers, counts, examples = pair_numbers(numbers, words[starts + i], ranked=i + 1 < length)
    return starts[examples], counts


def added_up(batches: Iterator[pa.RecordBatch], limit: int = HELD_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with the ``n`` of equal ones added up, as far as about ``limit`` bytes can hold them.

    If there are more, the rarer half goes out early, so that frequent ones are still added up.
    """

    def added(held: list[pa.RecordBatch]) -> pa.Table:
        keys = [name for name in held[0].schema.names if name != "n"]
        sums = pa.Table.from_batches(held).group_by(keys, use_threads=False).aggregate([("n", "sum")])
        return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= limit:
            table = added(held)
            if table.nbytes > limit // 2:
                counts = table["n"].to_numpy()
                rare = counts <= np.median(counts)
                yield from table.filter(pa.array(rare)).to_batches(1 << 16)
                table = table.filter(pa.array(~rare))
            held, size = table.to_batches(), table.nbytes
    if held:
        yield from added(held).to_batches(1 << 16)


def phrase_counts(blocks: DataFrame, longest: int, least: int, bits: int = LEAST_BITS) -> DataFrame:
    """``lang, phrase, size, n``: the phrases of up to ``longest`` words with their counts in parts of the ``blocks``.

    All phrases that occur ``least`` times in all blocks are there, and few others.  Each task counts as many blocks as
    it can, since a frequent phrase is in most blocks and would else come once from each.
    """
    word_hashes = F.transform("vocabulary", lambda w: F.xxhash64(w["lang"], w["word"]))
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    hashed = blocks.select("places", "vocabulary", word_hashes.alias("hashes")).coalesce(cores)
    tables: list[np.ndarray] = []
    for _ in range(longest):
        tables.append(frequent_places(hashed, tables, bits, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, hashes, vocabulary in zip(batch["places"], batch["hashes"], batch["vocabulary"]):
                hashes = hashes.values.to_numpy().view(np.uint64)
                langs, spelled = (vocabulary.values.field(name) for name in ("lang", "word"))
                for words in _parts(places, longest - 1):
                    for length, (starts, place) in enumerate(likely_phrases(words, hashes, tables[:-1], bits), 1):
                        frequent = tables[length - 1][place >> 3] >> (place & 7) & 1 == 1
                        starts = starts[frequent & (starts < PART_WORDS)]
                        if not len(starts):
                            continue
                        starts, counts = _distinct(words, starts, length)
                        parts = [spelled.take(pa.array(words[starts + i])) for i in range(length)]
                        phrases = pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]
                        sizes = pa.array(np.full(len(starts), length, np.int32))
                        yield pa.RecordBatch.from_arrays(
                            [langs.take(pa.array(words[starts])), phrases, sizes, pa.array(counts)], ["lang", "phrase", "size", "n"]
                        )

    return hashed.mapInArrow(lambda batches: added_up(count(batches)), "lang string, phrase string, size int, n long")


def _slices(words: str, shortest: int) -> Column:
    """All contiguous parts of an array that are shorter than it."""
    return F.expr(f"""flatten(transform(sequence({shortest}, size({words}) - 1),
                      s -> transform(sequence(1, size({words}) - s + 1), i -> slice({words}, i, s))))""")


def collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, covered: int = 100, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language of ``lang, text`` rows: lang, rank, phrase, a, l, r, n and score.

    Texts count in lower case (A-Z) and are cut at ``PIECE_ENDS``; words are what spaces and tabs separate within a
    piece.  A phrase has 2 to ``longest`` words and occurs at least ``least`` times (a).  Each cut in two parts with
    the counts l and r gives floor(1000 * a * n / (l * r)), n being all words of the language; the lowest counts, the
    first of equals.  A phrase goes if a longer one that holds it has at least ``covered`` percent of its count.
    NULL texts are empty, and a NULL language is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text().alias("text"))
    blocks = stored(word_blocks(texts), "word-blocks", "zstd", rows_at_once=1)
    words = blocks.select(F.inline("vocabulary"))
    sizes = stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "words-by-language")
    bits = table_bits(sizes.agg(F.sum("n")).first()[0] or 0)
    with small_batches(docs.sparkSession):
        counted = phrase_counts(blocks, longest, least, bits).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a"))
        known = stored(counted.filter(F.col("a") >= least), "phrases")
    # No word holds a space.
    known = known.withColumn("words", F.split("phrase", " "))

    longer = known.filter("size > 2").select("lang", F.explode(_slices("words", 2)).alias("words"), "a")
    covering = longer.groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("a").alias("held"))
    phrases = known.filter("size > 1").join(covering, ["lang", "phrase"], "left").filter(
        F.col("held").isNull() | (100 * F.col("held") < covered * F.col("a"))
    ).join(sizes, "lang").select("lang", "phrase", "words", "a", "n")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    for name, part in (("l", F.slice("words", 1, F.col("cut"))), ("r", F.slice("words", F.col("cut") + 1, F.size("words")))):
        side = known.select("lang", F.col("phrase").alias("_part"), F.col("a").alias(name))
        cuts = cuts.withColumn("_part", F.array_join(part, " ")).join(side, ["lang", "_part"]).drop("_part")
    # Products of counts may pass 64 bits.
    score = F.expr("(1000 * cast(a as decimal(19,0)) * cast(n as decimal(15,0))) div (cast(l as decimal(19,0)) * r)")
    lowest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut"))
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(lowest.alias("best"))
    best = scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # First the best of each part of a language, so that few rows of a large one meet in one task.
    parted = best.withColumn("_part", F.crc32("phrase") % 32)
    few = top_n_per_group(parted, ["lang", "_part"], order, top).drop("rank")
    return top_n_per_group(few, ["lang"], order, top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
