"""A bigram language model with Katz backoff, for scoring texts.

Counts are discounted by Good-Turing, and what the seen successors of a word leave of its
probability goes to all other words in proportion to their own probability, so every
distribution sums to one; so does the one over single words, with one share for all
words that were never seen.

Every pair of adjacent words is in the model with its own count. Words that make up at
least ``share`` of all tokens go to every task, as do the most common pairs; there are no
more than 1 / ``share`` such words, however large the corpus. All other pairs are dealt by
hash over slices of a bounded size, and rarer words are looked up by joins.
A text is first scored as if it had none of these pairs; they then go to their slices,
packed, and come back as one correction for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from salesflow.llm.text import lengths, read_documents, small_batches
from salesflow.session import stored

SHARE = 1e-7
# Pairs that make up this many times as much go to every task.
HOT = 10
# Tokens whose pairs make up a slice, about.
SLICE_TOKENS = 1_000_000
# Bytes of the texts that a task looks at together, about; their pairs are packed together on their way to the slices.
TEXT_BYTES = 5_000_000
# Pairs that a task packs together for the slices, about.
PACKED_PAIRS = 300_000
# Counts above this are taken as they are.
DISCOUNTED = 5
END = -1


@dataclass
class Tokens:
    """The tokens of some texts: their words, A-Z in lower case, and an end after each text.

    ``distinct`` has a hash below 0 for each different one, ``at`` the place there of every
    token, text after text, and ``owner`` the number of its text; there are ``texts`` of them.
    """

    distinct: np.ndarray
    at: np.ndarray
    owner: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        words = lists.flatten()
        # White space at the ends of a text leaves empty words there.
        filled = lengths(words) > 0
        owner = np.repeat(np.arange(len(texts)), lengths(lists))[filled]
        words = words.dictionary_encode()
        found = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)) | np.uint64(1 << 63)
        ends = np.searchsorted(owner, np.arange(len(texts)), "right")
        return cls(np.append(hashes.view(np.int64), END), np.insert(words.indices.to_numpy()[filled].astype(np.int64), ends, len(found)),
                   np.insert(owner, ends, np.arange(len(texts))), len(texts))


def token_hashes(text: str | None) -> np.ndarray:
    """The tokens of one text as hashes."""
    tokens = Tokens.of(pa.array([text], pa.string()))
    return tokens.distinct[tokens.at]


def pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair of words, given as places among the frequent words or else as hashes.

    Two places make a number from 0 on, any other pair a hash below 0.
    """
    mixed = first * np.int64(0x2545F4914F6CDD1D) + second | np.int64(-1 << 63)
    return np.where((first >= 0) & (second >= 0), first << 32 | second, mixed)


def text_pairs(words: np.ndarray) -> np.ndarray:
    """The code of each token with the one before; a text begins after an end, the first one after the last."""
    return pair_codes(np.roll(words, 1), words)


def pack(numbers: np.ndarray) -> bytes:
    """Long integers with their first bytes together, then their second ones and so on: small ones compress well."""
    return numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def slice_of(numbers: np.ndarray, slices: int) -> np.ndarray:
    of = ((numbers.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(slices)
    return of.astype(np.min_scalar_type(slices))


def by_slice(pairs: np.ndarray, slices: int) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """For each slice its number, where its pairs are, in order, and their packed differences."""
    order = np.argsort(pairs, kind="stable")
    of = slice_of(pairs[order], slices)
    order, of = order[again := np.argsort(of, kind="stable")], of[again]
    cuts = np.searchsorted(of, np.arange(slices + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        at = order[cuts[k]:cuts[k + 1]]
        yield int(k), at, pack(np.diff(pairs[at], prepend=0))


def discounts(having: dict[int, int]) -> list[float]:
    """Katz's discounts of the counts 1 to DISCOUNTED; ``having[r]`` items occur r times.

    1 (no discount) where the numbers are too few to give one between 0 and 1.
    """
    n = [having.get(r, 0) for r in range(DISCOUNTED + 2)]
    rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    found = []
    for r in range(1, DISCOUNTED + 1):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 1.0
        found.append(d if 0 < d < 1 else 1.0)
    return found


def _discounted(count: Column, by: list[float]) -> Column:
    factor = F.element_at(F.array(*map(F.lit, by)), F.least(count, F.lit(DISCOUNTED)).cast("int"))
    return F.when(count <= DISCOUNTED, factor * count).otherwise(count)


def _having(counts: DataFrame) -> dict[int, int]:
    return {r["n"]: r["k"] for r in counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").agg(F.count("*").alias("k")).collect()}


@dataclass
class Lookup:
    """Sorted keys with one value each."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, key: str, *values: str) -> Lookup:
        """From a table that is known to be small; values become the columns of an array."""
        table = rows.select(key, *values).toArrow()
        keys = table[key].to_numpy()
        order = np.argsort(keys)
        return cls(keys[order], np.column_stack([table[v].to_numpy() for v in values]).astype(float)[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the keys are, and whether they are there at all."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where the keys are; those that are not there stay as they are."""
        at, known = self.find(keys)
        return np.where(known, at, keys)


@dataclass
class KatzModel:
    """``words``: key; log_p, log_backoff, log_n and n of frequent words.

    ``hot`` has the counts of the most common pairs, ``pairs`` those of all pairs of frequent
    words by slice, and of all others what they add to a score; ``discounts`` are theirs.
    ``table`` has the count ``n`` and ``log_p`` of every word, and its ``log_backoff``;
    ``tokens`` and ``vocabulary`` are totals; ``log_unseen`` is shared by all words not in the table.
    """

    words: Lookup
    hot: Lookup
    pairs: DataFrame
    slices: int
    discounts: np.ndarray
    table: DataFrame
    tokens: int
    vocabulary: int
    log_unseen: float


def gain(pairs: np.ndarray, n: np.ndarray, words: Lookup, by: np.ndarray) -> np.ndarray:
    """What log10 of a pair's probability is above that of backing off, from its count."""
    log_p, log_backoff, log_n = words.values[:, :3].T
    first, second = pairs >> 32, pairs & 0xFFFFFFFF
    return np.log10(discounted(n, by)) - log_n[first] - log_backoff[first] - log_p[second]


def discounted(n: np.ndarray, by: np.ndarray) -> np.ndarray:
    return n * by[np.minimum(n, DISCOUNTED + 1).astype(int) - 1]


def count_tokens(texts: DataFrame) -> DataFrame:
    """``word, n``: occurrences of every token, counted within each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0, TEXT_BYTES):
            tokens = Tokens.of(batch.column(0))
            n = np.bincount(tokens.at, minlength=len(tokens.distinct))
            yield pa.RecordBatch.from_arrays([pa.array(tokens.distinct[n > 0]), pa.array(n[n > 0])], names=["word", "n"])
    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


COUNTED = "slice int, pairs binary, n binary, first binary, second binary, times binary, ends binary"


def count_pairs(texts: DataFrame, frequent: Lookup, slices: int) -> DataFrame:
    """All pairs of adjacent tokens and their counts, packed in one row for each slice.

    ``pairs, n`` are those of two frequent words; ``first, second, times`` have a rarer one.
    All pairs that end in the same rare word are in the same slice, which so knows how
    often the word occurs: ``ends``, 0 for frequent ones.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    names = ["slice", "pairs", "n", "first", "second", "times", "ends"]

    def row(k: int, *packed: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), *[pa.array([x], pa.binary()) for x in packed]], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0, TEXT_BYTES):
            tokens = Tokens.of(batch.column(0))
            second = shared.value.places(tokens.distinct)[tokens.at]
            first = np.roll(second, 1)
            codes = pair_codes(first, second)
            pairs, n = np.unique(codes[codes >= 0], return_counts=True)
            for k, at, packed in by_slice(pairs, slices):
                yield row(k, packed, pack(n[at]), b"", b"", b"", b"")
            first, second = first[codes < 0], second[codes < 0]
            _, at, n = np.unique(codes[codes < 0], return_index=True, return_counts=True)
            first, second = first[at], second[at]
            of = slice_of(np.where(second < 0, second, first), slices)
            order = np.argsort(of, kind="stable")
            cuts = np.searchsorted(of[order], np.arange(slices + 1))
            for k in np.flatnonzero(np.diff(cuts)):
                at = order[cuts[k]:cuts[k + 1]]
                yield row(int(k), b"", b"", pack(first[at]), pack(second[at]), pack(n[at]), b"")

    def add_up(table: pa.Table) -> pa.Table:
        pairs, at = np.unique(np.concatenate([np.cumsum(unpack(x)) for x in table["pairs"]]), return_inverse=True)
        first, second, n, times = (np.concatenate([unpack(x) for x in table[c]]) for c in ("first", "second", "n", "times"))
        n = np.bincount(at, n, len(pairs))
        _, one, at = np.unique(pair_codes(first, second), return_index=True, return_inverse=True)
        first, second, times = first[one], second[one], np.bincount(at, times, len(one))
        _, at = np.unique(second, return_inverse=True)
        ends = np.where(second < 0, np.bincount(at, times)[at], 0)
        return pa.Table.from_batches([row(table["slice"][0].as_py(), pack(np.diff(pairs, prepend=0)), *map(pack, (n, first, second, times, ends)))])

    # Each slice has a partition, and so a file, of its own: a task never reads several at once.
    return texts.mapInArrow(count, COUNTED).repartitionById(slices, F.col("slice")).groupBy("slice").applyInArrow(add_up, COUNTED)


def _of_pairs(pairs: DataFrame, columns: str, schema: str, make) -> DataFrame:
    """A table of what ``make`` gives for the given columns of each slice."""
    names = columns.split()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                found = make(*[np.cumsum(unpack(x)) if c == "pairs" else unpack(x) for c, x in zip(names, row)])
                yield from [pa.RecordBatch.from_pydict(found)] if isinstance(found, dict) else found
    return pairs.select(*names).mapInArrow(each, schema)


def fit_katz(df: DataFrame, text_col: str = "text", share: float = SHARE) -> KatzModel:
    """Counts the tokens and pairs of all texts and derives the model. Null texts are empty."""
    texts = df.select(F.col(f"`{text_col}`").cast("string").alias("text"))
    counts = stored(count_tokens(texts), "word-counts")
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # One more than all tokens, so that something is always left for unseen words.
    of_words = discounts(_having(counts))
    table = counts.select("word", "n", (_discounted(F.col("n"), of_words) / (total + 1)).alias("p"))
    unseen = 1 - (table.agg(F.sum("p")).first()[0] or 0.0)
    words = Lookup.of(table.where(F.col("n") >= share * total), "word", "n", "p")
    n, p = words.values.T

    slices = total // SLICE_TOKENS + 1
    pairs = stored(count_pairs(texts, words, slices), "pair-counts")

    def frequencies(n, times):
        n = np.concatenate([n, times])
        r, k = np.unique(n[n <= DISCOUNTED + 1], return_counts=True)
        return {"r": r, "k": k}
    having = _of_pairs(pairs, "n times", "r long, k long", frequencies).groupBy("r").agg(F.sum("k").alias("k")).collect()
    by, by_word = np.array([*discounts({x["r"]: x["k"] for x in having}), 1.0]), np.array([*of_words, 1.0])

    def alone(second, ends):
        """The probabilities of the second words by themselves."""
        return np.where(second < 0, discounted(np.maximum(ends, 1), by_word) / (total + 1), np.append(p, 0)[np.maximum(second, -1)])

    def successors(pairs, n, first, second, times, ends):
        known, at = np.unique(np.concatenate([pairs >> 32, first]), return_inverse=True)
        n, own = np.concatenate([n, times]), np.concatenate([p[pairs & 0xFFFFFFFF], alone(second, ends)])
        return {"first": known} | {c: np.bincount(at, x, len(known)) for c, x in (("n", n), ("after", discounted(n, by)), ("alone", own))}
    sums = _of_pairs(pairs, "pairs n first second times ends", "first long, n double, after double, alone double", successors).groupBy("first").agg(
        *[F.sum(c).alias(c) for c in ("n", "after", "alone")])
    # What a word's successors leave, over what they leave as single words. Where every
    # word is a successor there is nothing to back off to, and they share all.
    every = F.col("alone") > 1 - 1e-12
    sums = sums.withColumn("of", F.when(every, F.col("after")).otherwise(F.col("n") + 1))
    backoff = F.when(every, 1.0).otherwise((1 - F.col("after") / F.col("of")) / (1 - F.col("alone")))
    sums = stored(sums.select("first", F.log10("of").alias("log_n"), F.log10(backoff).alias("log_backoff")), "word-backoffs")
    rare = sums.where("first < 0")
    log_backoff, log_n = Lookup.of(sums.where("first >= 0"), "first", "log_backoff", "log_n").values.T
    words = Lookup(words.keys, np.column_stack([np.log10(p), log_backoff, log_n, n]))

    def after_frequent(first, second, times, ends):
        """What the pairs of a frequent and a rare word add, packed."""
        one = first >= 0
        first, second = first[one], second[one]
        gain = np.log10(discounted(times[one], by)) - np.log10(alone(second, ends[one])) - log_n[first] - log_backoff[first]
        return pack_gains(pair_codes(first, second), gain, slices)

    def after_rare(first, second, times, ends):
        """The same after a rare word, whose own part is still missing."""
        one = first < 0
        first, second = first[one], second[one]
        return {"pair": pair_codes(first, second), "first": first, "gain": np.log10(discounted(times[one], by)) - np.log10(alone(second, ends[one]))}
    columns = "first second times ends"
    others = _of_pairs(pairs, columns, "pair long, first long, gain double", after_rare).join(rare, "first").select(
        "pair", (F.col("gain") - F.col("log_n") - F.col("log_backoff")).alias("gain"))
    others = _packed(others, slices).union(_of_pairs(pairs, columns, GAINS, after_frequent))

    least = HOT * share * total
    hot = _of_pairs(pairs, "pairs n", "pair long, n long", lambda pairs, n: {"pair": pairs[n >= least], "n": n[n >= least]})
    table = table.join(rare.select(F.col("first").alias("word"), "log_backoff"), "word", "left")
    return KatzModel(words, Lookup.of(hot, "pair", "n"), pairs.select("slice", "pairs", "n").unionByName(others, allowMissingColumns=True),
                     slices, by, table.select("word", "n", F.log10("p").alias("log_p"), "log_backoff"), total, vocabulary, float(np.log10(unseen)))


GAINS = "slice int, pairs binary, gains binary"


def pack_gains(pairs: np.ndarray, gain: np.ndarray, slices: int) -> Iterator[pa.RecordBatch]:
    for k, at, packed in by_slice(pairs, slices):
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([packed]), pa.array([gain[at].tobytes()])], names=["slice", "pairs", "gains"])


def _packed(gains: DataFrame, slices: int) -> DataFrame:
    """``slice, pairs, gains`` from a row for each pair."""
    def pack_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
                rows += len(batch)
            if waiting and (batch is None or rows >= PACKED_PAIRS):
                yield from pack_gains(*[np.concatenate([b.column(c).to_numpy() for b in waiting]) for c in (0, 1)], slices)
                waiting, rows = [], 0
    return gains.mapInArrow(pack_all, GAINS)


def score_texts(df: DataFrame, model: KatzModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, n_known, base_score, score`` of every text.

    ``score`` is the log10 probability of the text with its end. ``base_score`` is that
    of single words with 0.1 added to every count. Null texts are empty: an end only.
    Rows that repeat an id are added up.
    """
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    smooth = float(np.log10(model.tokens + 0.1 * (model.vocabulary + 1)))
    times = F.col("times")
    alone = _single_words(rows, model, smooth).join(model.table, "word", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.when(F.col("n").isNotNull(), times).otherwise(0)).alias("n_known"),
        (F.col("base_score") + times * (F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1)) - F.lit(smooth))).alias("base_score"),
        (F.col("score") + times * (F.coalesce("log_p", F.lit(model.log_unseen)) + F.coalesce("log_backoff", F.lit(0.0)))).alias("score"))
    return alone.unionByName(_pair_gains(rows, model), allowMissingColumns=True).groupBy("id").agg(
        *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]).withColumnRenamed("id", id_col)


def _single_words(rows: DataFrame, model: KatzModel, smooth: float) -> DataFrame:
    """A row with the sums of each text, all but the hottest pairs backed off, then one for each of its rare words."""
    shared = rows.sparkSession.sparkContext.broadcast((model.words, model.hot, model.discounts))
    names = ["id", "word", "times", "n_tokens", "n_known", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, hot, by = shared.value
        log_p, log_backoff, _, count = words.values.T
        log_count = np.log10(count + 0.1) - smooth
        for batch in small_batches(batches, 1, TEXT_BYTES):
            tokens = Tokens.of(batch.column(1))
            k, owner, at = tokens.texts, tokens.owner, words.places(tokens.distinct)[tokens.at]
            known, pairs = at >= 0, text_pairs(at)
            place, seen = hot.find(pairs)
            # Every token comes once before and once after another. The table adds the same for rare words.
            own = np.bincount(owner[known], (log_backoff + log_p)[at[known]], k) + np.bincount(
                owner[seen], gain(pairs[seen], hot.values[place[seen], 0], words, by) if seen.any() else None, k)
            sums = np.column_stack([np.bincount(owner, minlength=k), np.bincount(owner[known], minlength=k),
                                    np.bincount(owner[known], log_count[at[known]], k), own])
            # One number for each rare word of a text.
            rare, times = np.unique(owner[~known] * len(tokens.distinct) + tokens.at[~known], return_counts=True)
            owner, rare = np.append(np.arange(k), rare // len(tokens.distinct)), tokens.distinct[rare % len(tokens.distinct)]
            own = np.arange(len(owner)) < k
            padded = np.concatenate([sums, np.zeros((len(owner) - k, 4))])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(owner)),
                pa.array(np.append(np.zeros(k, np.int64), rare), mask=own),
                pa.array(np.append(np.zeros(k, np.int64), times)),
                *[pa.array(padded[:, c].astype(np.int64)) for c in (0, 1)], *[pa.array(padded[:, c]) for c in (2, 3)]],
                names=names)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, word long, times long, n_tokens long, n_known long, base_score double, score double")


def _pair_gains(rows: DataFrame, model: KatzModel) -> DataFrame:
    """``id, score``: what the pairs of a text add to its score, but for the hottest pairs.

    The answers of all slices for texts that were packed together are added up before they become rows.
    """
    shared = rows.sparkSession.sparkContext.broadcast((model.words, model.hot, model.discounts))
    kind, slices = rows.schema["id"].dataType, model.slices
    asked = StructType().add("slice", "integer").add("pack", "long").add("pairs", "binary").add("texts", "binary").add("ids", ArrayType(kind))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, hot, _ = shared.value
        for batch in small_batches(batches, 1, TEXT_BYTES):
            tokens = Tokens.of(batch.column(1))
            owner, pairs = tokens.owner, text_pairs(words.places(tokens.distinct)[tokens.at])
            # Only brings answers together: each has its own ids.
            name = xxhash.xxh3_64_intdigest(repr(batch.column(0).to_pylist()).encode()) >> 1
            rest = ~hot.find(pairs)[1]
            owner, pairs = owner[rest], pairs[rest]
            for k, at, packed in by_slice(pairs, slices):
                texts, place = np.unique(owner[at], return_inverse=True)
                ids = batch.column(0).take(pa.array(texts))
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([name]), pa.array([packed]), pa.array([pack(place)]),
                                                  pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)], names=asked.names)

    def answer(questions: pa.Table, counts: pa.Table) -> pa.Table:
        words, _, by = shared.value
        codes = [np.cumsum(unpack(x)) for x in counts["pairs"]]
        gains = [gain(x, unpack(n), words, by) if n.is_valid else np.frombuffer(own.as_buffer()) for x, n, own in zip(codes, counts["n"], counts["gains"])]
        codes, gains = (np.concatenate([np.zeros(0, kind), *parts]) for kind, parts in ((np.int64, codes), (float, gains)))
        order = np.argsort(codes)
        known = Lookup(codes[order], gains[order])
        sums = []
        for packed, texts, own in zip(questions["pairs"], questions["texts"], questions["ids"]):
            pairs = np.cumsum(unpack(packed))
            at, seen = known.find(pairs)
            value = np.zeros(len(pairs))
            value[seen] = known.values[at[seen]]
            sums.append(np.bincount(unpack(texts), value, len(own.values)))
        return pa.table({"pack": questions["pack"], "ids": questions["ids"], "sums": pa.array(sums, pa.list_(pa.float64()))})

    def add_up(answers: pa.Table) -> pa.Table:
        flat = pa.table({"id": pc.list_flatten(answers["ids"]), "score": pc.list_flatten(answers["sums"])})
        return flat.group_by("id").aggregate([("score", "sum")]).rename_columns(["id", "score"])

    answers = rows.mapInArrow(ask, asked).groupBy("slice").cogroup(model.pairs.groupBy("slice")).applyInArrow(
        answer, StructType().add("pack", "long").add("ids", ArrayType(kind)).add("sums", ArrayType(DoubleType())))
    return answers.groupBy("pack").applyInArrow(add_up, StructType().add("id", kind).add("score", "double"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model = fit_katz(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
