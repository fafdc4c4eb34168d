"""Packing token sequences of documents into full training sequences.

Which lengths share a sequence is decided on the histogram of lengths, whose
size does not depend on the number of documents.  A configuration is a multiset
of lengths that fits one sequence.  The linear program "cover every length with
as few configurations as possible" is solved by multiplicative weights.  A knapsack
by dynamic programming finds the dearest configurations at given prices.  Among
those found so far, lengths that are covered too little get dearer and
configurations worth more than a sequence are used more, until both settle; new
prices then find new configurations.  Prices also bound the optimum from below, and
the program ends when its cover is close to that bound.  The cover is rounded down,
and what rounding leaves over is packed by best fit.  Documents then take their
places by their rank among those of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.encoding import append_id, ids_crc32, slices, text_encoder, tokenizer_path
from marketframe.sources.storage import fresh_path, write_table

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECE}, sequence_id long, offset long"

#: How far a cover may lie above the lower bound, as a part of the bound.
GAP = 1e-3
#: In the first cover: how fast a length gets cheap while it is covered, and steps between two knapsacks.
RATE, STEPS = 0.05, 3
#: Updates of the weights between two knapsacks, and their step; the updates settle for steps below 0.5.
UPDATES, STEP = 600, 0.4
#: Rounds in a row that may bring neither a better cover nor a better bound.
PATIENCE = 20

Configuration = tuple[tuple[int, int], ...]  # pairs of a length and how often it occurs


def highest_totals(prices: np.ndarray) -> np.ndarray:
    """The highest total price of lengths that fit each room; ``prices`` has -inf for absent lengths."""
    best, total = np.zeros(len(prices)), np.empty(len(prices))
    for n in np.flatnonzero(prices > 0).tolist():
        price, size = prices[n], n
        while size < len(prices):  # 1, 2, 4, ... copies, so any number of them
            shifted = np.add(best[:-size], price, out=total[size:])
            np.maximum(best[size:], shifted, out=best[size:])
            price, size = 2 * price, 2 * size
    return best


def _filled(n: int, prices: np.ndarray, best: np.ndarray) -> Counter[int]:
    """The dearest configuration that holds ``n``."""
    found, room = Counter([n]), len(prices) - 1 - n
    while room > 0:
        totals = prices[1 : room + 1] + best[room - 1 :: -1][:room]
        last = int(totals.argmax()) + 1
        if totals[last - 1] <= 0:
            break
        found[last] += 1
        room -= last
    return found


class ConfigurationProgram:
    """The linear program "cover every length with as few configurations as possible".

    ``bound`` is the best lower bound so far: the value of all lengths at some
    prices over that of the dearest configuration.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.lengths = np.array(sorted(counts))
        self.place = np.zeros(capacity + 1, np.int64)
        self.place[self.lengths] = np.arange(len(counts))
        self.demand = np.array([counts[n] for n in self.lengths.tolist()], float)
        self.alone = capacity // self.lengths  # how many of one length fit
        self.bound, self.bound_prices = 0.0, self.lengths / capacity

    def knapsack(self, prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Prices by length and the best totals by room; raises the bound."""
        by_length = np.full(len(self.place), -np.inf)
        by_length[self.lengths] = prices
        best = highest_totals(by_length)
        if (bound := prices @ self.demand / best[-1]) > self.bound:
            self.bound, self.bound_prices = bound, prices / best[-1]
        return by_length, best

    def first_cover(self) -> dict[Configuration, float]:
        """A cover by the dearest configurations, each used until one of its lengths is covered."""
        used: Counter[Configuration] = Counter()
        left, is_open = self.demand.copy(), np.ones(len(self.lengths), bool)
        for step in range(len(self.lengths)):
            if step % STEPS == 0:
                now = self.bound_prices * np.exp(RATE * (left / self.demand - 1))
                by_length = np.full(len(self.place), -np.inf)
                by_length[self.lengths[is_open]] = now[is_open]
                best = highest_totals(by_length)
            totals = by_length[self.lengths] + best[len(best) - 1 - self.lengths]
            n = int(self.lengths[len(totals) - 1 - totals[::-1].argmax()])  # the longest of equals
            chosen = _filled(n, by_length, best)
            at, times = self.place[list(chosen)], np.array(list(chosen.values()))
            closed = at[(left[at] / times).argmin()]
            amount = (left[at] / times).min()
            left[at] = np.maximum(left[at] - amount * times, 0)
            used[tuple(sorted(chosen.items()))] += float(amount)
            is_open[closed], by_length[self.lengths[closed]] = False, -np.inf
        return dict(used)

    def reweigh(self, pool: dict[Configuration, float], prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Amounts of the configurations in ``pool``, their values, and prices, settled against each other.

        Both sides move by factors and look one step ahead, and the later half
        of the steps is averaged.
        """
        size, fewest = len(pool), sum(pool.values())
        column = np.repeat(np.arange(size), [len(x) for x in pool])
        lengths, times = np.array([pair for x in pool for pair in x]).T
        at = self.place[lengths]

        def covered(amounts: np.ndarray) -> np.ndarray:
            return np.bincount(at, times * amounts[column], len(prices)) / self.demand

        def worth(prices: np.ndarray) -> np.ndarray:
            return np.bincount(column, times * prices[at], size)

        amounts = np.maximum(list(pool.values()), 1e-4 * fewest / size)
        prices = np.maximum(prices, 1e-9)
        cover, value = np.log(covered(amounts)), np.log(worth(prices))
        amount_sum, price_sum = np.zeros(size), np.zeros(len(prices))
        for step in range(UPDATES):
            last_cover, last_value = cover, value
            cover, value = np.log(covered(amounts)), np.log(worth(prices))
            prices = np.maximum(prices * np.exp(-STEP * (2 * cover - last_cover)), 1e-9)
            amounts = np.maximum(amounts * np.exp(STEP * (2 * value - last_value)), 1e-9 * fewest / size)
            if 2 * step >= UPDATES:
                amount_sum += amounts
                price_sum += prices
        half = UPDATES - (UPDATES + 1) // 2
        return amount_sum / half, worth(price_sum / half), price_sum / half

    def completed(self, pool: dict[Configuration, float]) -> dict[Configuration, float]:
        """``pool`` with what it covers too little covered by sequences of one length each."""
        found, covered = Counter(pool), np.zeros(len(self.lengths))
        for configuration, amount in pool.items():
            for n, times in configuration:
                covered[self.place[n]] += times * amount
        short = np.maximum(self.demand - covered, 0) / self.alone
        for n, times, amount in zip(self.lengths.tolist(), self.alone.tolist(), short.tolist()):
            if amount > 0:
                found[((n, times),)] += amount
        return dict(found)

    def solve(self, gap: float) -> dict[Configuration, float]:
        """A cover within ``gap`` of the bound, or the best found when rounds stop getting closer."""
        self.knapsack(self.bound_prices)
        cover = self.first_cover()
        fewest, prices, idle = sum(cover.values()), self.bound_prices, 0
        pool = {((n, times),): 0.0 for n, times in zip(self.lengths.tolist(), self.alone.tolist())} | cover
        while fewest > self.bound * (1 + gap) and idle < PATIENCE:
            bound, idle = self.bound, idle + 1
            amounts, values, prices = self.reweigh(pool, prices)
            settled = dict(zip(pool, amounts.tolist()))
            found = self.completed(settled)
            if (total := sum(found.values())) < fewest:
                fewest, cover, idle = total, found, 0
            # forget configurations that are hardly used and worth much less than a sequence
            least = 1e-3 * fewest / len(self.lengths)
            pool = {x: n for (x, n), value in zip(settled.items(), values.tolist()) if value > 0.9 or n > least or len(x) == 1}
            by_length, best = self.knapsack((prices + self.bound_prices) / 2)
            for n in self.lengths.tolist():
                pool.setdefault(tuple(sorted(_filled(n, by_length, best).items())), 0.0)
            if self.bound > bound:
                idle = 0
        return cover


def fractional_cover(counts: dict[int, int], capacity: int, gap: float = GAP) -> dict[Configuration, float]:
    """Configurations and how often a cover uses each that is within ``gap`` of the fewest possible."""
    return ConfigurationProgram(counts, capacity).solve(gap) if counts else {}


def _best_fit(left: dict[int, int], capacity: int) -> Counter[int]:
    """One sequence filled with the longest of the lengths left that still fit."""
    found, room = Counter(), capacity
    for n in sorted(left, reverse=True):
        if times := min(room // n, left[n]):
            found[n] = times
            room -= n * times
    return found


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Configurations and whole numbers of sequences that hold exactly ``counts``."""
    left, plan = dict(counts), []

    def use(configuration: dict[int, int], most: float) -> None:
        times = int(min(most, *(left.get(n, 0) // k for n, k in configuration.items())))
        if times > 0:
            plan.append((dict(configuration), times))
            for n, k in configuration.items():
                left[n] -= k * times
                if not left[n]:
                    del left[n]

    cover = fractional_cover(counts, capacity)
    for configuration, amount in sorted(cover.items(), key=lambda x: (-x[1], x[0])):
        use(dict(configuration), amount + 1e-6)  # a whole amount may come out a little lower
    while left:
        use(_best_fit(left, capacity), float("inf"))
    return plan


def _slots(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Runs of equal places: length, first rank, first sequence, offset; sorted."""
    ranks, sequence, rows = Counter(), 0, []
    for configuration, times in plan:
        offset = 0
        for n, k in configuration.items():
            for _ in range(k):
                rows.append((n, ranks[n], sequence, offset))
                ranks[n] += times
                offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The ids of every document, with ``end_id`` at the end, cut every ``capacity`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            names = batch.column(0).to_pylist()
            for a, b in slices(batch.column(1)):
                ids, counts = append_id(*encoder.encode(batch.column(1).slice(a, b - a)), end_id)
                rows, first = [], 0
                for name, n in zip(names[a:b], counts.tolist()):
                    for piece, start in enumerate(range(0, n, capacity)):
                        length = min(capacity, n - start)
                        rows.append((name, piece, start, length, ids_crc32(ids[first + start : first + start + length])))
                    first += n
                columns = [pa.array(x, pa.int32() if i == 1 else pa.int64()) for i, x in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE)


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """``rank`` of every piece among those of its length, from 0.

    A length may hold most pieces, so each is numbered in about sqrt(total)
    shares, and the sizes of the shares are added up.
    """
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(int(total**0.5) + 1)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "share").count().select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece")) - 1
    return dealt.withColumn("within", within).join(sizes, ["length", "share"]).withColumn("rank", F.col("base") + F.col("within"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Packs the token ids of all documents into sequences of at most ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` and ``length``
    (its span of the document's ids), ``ids_crc32``, ``sequence_id`` and
    ``offset`` (its place there, without gaps).  Only documents longer than
    ``capacity`` are cut.  A null text counts as empty and holds ``end_id`` only.
    """
    spark = docs.sparkSession
    pieces = write_table(token_pieces(docs, tokenizer, capacity, end_id), fresh_path(spark, "pieces"))
    counts = {x["length"]: x["count"] for x in pieces.groupBy("length").count().collect()}  # `capacity` rows at most
    slots = spark.sparkContext.broadcast(_slots(plan_sequences(counts, capacity)))
    columns = [name.split()[0] for name in PIECE.split(", ")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = slots.value.T
        keys = (length << 48) + first
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, side="right") - 1
            places = [pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), *places], [*columns, "sequence_id", "offset"])

    return _ranked(pieces, sum(counts.values())).select(*columns, "rank").mapInArrow(place, PLACED)


def pack_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
