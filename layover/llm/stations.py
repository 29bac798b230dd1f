"""Shuffling billions of tiny values as packed parcels instead of as rows.

The corpus is dealt out to *stations*, groups of documents of a few megabytes each. A station
packs all that it has for another into one row. Were each to write to all others, parcels would
shrink to single values as the corpus grows; so a station has at most ``fan_out`` neighbours, and
a parcel takes as many shuffles as its address has digits: one up to 2 GB of text, three up to
500 TB. Stations on the way combine what they pass on, which keeps frequent values harmless.

A document's station follows from its id and text alone, so lost work is redone identically. A row
that is repeated more often than a station holds is counted where it lies, and dealt out in shares.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from layover.llm import corpus
from layover.llm.arrays import sizes_to_offsets, pack, iter_run_slices, unpack
from layover.llm.words import BLOCK_BYTES, ROW_BYTES
from layover.storage.scratch import store

MESSAGE_SCHEMA = pa.schema(
    {"station": pa.int32(), "sender": pa.int32(), "content": pa.binary()}
)
# Shares fall on stations by hash, so each is kept to a fraction of what a station holds.
SPLITS_PER_SHARD = 8


class ShardingConfig(NamedTuple):
    """How finely work is dealt out. It governs memory and the number of shuffles."""

    station_bytes: int = BLOCK_BYTES
    fan_out: int = 512


@dataclass(frozen=True)
class Network:
    """Stations numbered with ``hops`` digits of base ``base``; each hop sets one digit right."""

    base: int
    hops: int

    @classmethod
    def of_at_least(cls, stations: int, fan_out: int) -> "Network":
        """The smallest network of so many stations among those with the fewest hops."""
        if fan_out < 2:
            raise ValueError("a station needs at least two neighbours")
        hops = next(hops for hops in count(1) if fan_out**hops >= stations)
        return cls(next(base for base in count(1) if base**hops >= stations), hops)

    @property
    def stations(self) -> int:
        return self.base**self.hops

    def next_stop(self, here: int, targets: np.ndarray, hop: int) -> np.ndarray:
        """Where values bound for ``targets`` go from ``here`` on hop number ``hop``, from 0."""
        unit = self.base ** (self.hops - 1 - hop)
        return targets // unit * unit + here % unit


class ShardedCorpus(NamedTuple):
    """Documents at their stations, and what was learnt about them on the way.

    A row ``is_copy`` if one of smaller rank has its text. Its ``share`` is above 0 only if the very
    same row also lies elsewhere, in share 0.
    """

    network: Network
    rows: DataFrame  # station, doc_id, rank, digest, text, share, is_copy
    listing: DataFrame  # doc_id, rank, variant, digest, size; stored
    distinct_texts: int
    total_bytes: int


def shard_documents(docs: DataFrame, sizing: ShardingConfig) -> ShardedCorpus:
    """Deal documents out evenly, copies of one text included, in a single shuffle of the texts."""
    digest = F.unhex(F.substring(F.sha2(corpus.text(), 256), 1, 32)).alias("digest")
    texts = docs.select(
        corpus.doc_id(), corpus.rank(), corpus.variant_hash(), digest, corpus.text()
    )
    listing = store(
        texts.withColumn("size", F.octet_length("text")).drop("text"), "listing"
    )
    ranks = listing.groupBy("digest").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    ranks = store(ranks, "text-ranks")
    repeats = store(listing.groupBy("rank", "digest", "size").count(), "repeats")
    copies = repeats.join(ranks.where("first < last"), "digest").where("rank > first")
    total_bytes = listing.agg(F.sum(F.col("size") + ROW_BYTES)).first()[0] or 0

    cores = docs.sparkSession.sparkContext.defaultParallelism
    stations = max(-(-total_bytes // sizing.station_bytes), cores)
    network = Network.of_at_least(stations, sizing.fan_out)
    # A copy is announced by a row without text that travels to the same station.
    copies = store(copies.select("rank", "digest"), "copies")
    travelling = _assign_splits(
        texts.drop("variant"), copies, repeats, sizing.station_bytes
    )
    address = ["rank", "digest", "share"]
    station = F.pmod(F.xxhash64(*address), F.lit(network.stations)).cast("int")
    announced = F.bool_or(F.isnull("text")).over(
        Window.partitionBy("station", *address)
    )
    arrived = shuffle_to_shards(travelling.withColumn("station", station))
    rows = arrived.withColumn("times", _explode_range(F.col("times"))).drop("times")
    rows = rows.withColumn("is_copy", announced).dropna(subset="text")
    return ShardedCorpus(network, rows, listing, ranks.count(), total_bytes)


def _assign_splits(
    texts: DataFrame, copies: DataFrame, repeats: DataFrame, station_bytes: int
) -> DataFrame:
    """Texts and announcements with a ``share``; a text stands for its row so many ``times``."""
    single = texts.unionByName(copies, allowMissingColumns=True)
    single = single.withColumns(
        {"share": F.lit(0).cast("long"), "times": F.lit(1).cast("long")}
    )
    key = ["rank", "digest"]
    share_bytes = station_bytes / SPLITS_PER_SHARD
    fitting = F.ceil(share_bytes / (F.col("size") + ROW_BYTES)).alias("fitting")
    piles = store(
        repeats.where(F.col("count") > fitting).select(*key, fitting), "piles"
    )
    if piles.isEmpty():
        return single

    counted = texts.join(piles, key).groupBy(*texts.columns, "fitting").count()
    counted = store(counted, "piled-texts")
    shares = (
        counted.withColumn(
            "share", _explode_range(F.ceil(F.col("count") / F.col("fitting")))
        )
        .withColumn(
            "times",
            F.least("fitting", F.col("count") - F.col("share") * F.col("fitting")),
        )
        .drop("text", "count", "fitting")
        .repartition(corpus.shuffle_partitions(texts.sparkSession), *key, "share")
    )
    return (
        single.join(piles, key, "anti")
        .unionByName(shares.join(counted.select("digest", "text").distinct(), "digest"))
        .unionByName(shares.join(copies, key, "semi"), allowMissingColumns=True)
    )


def _explode_range(number: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), number - 1))


def shuffle_to_shards(rows: DataFrame) -> DataFrame:
    """Shuffle rows to their ``station``. Steps of one query that read them share that shuffle."""
    return rows.repartitionById(
        corpus.shuffle_partitions(rows.sparkSession), F.col("station")
    )


def apply_per_shard(
    work: Callable[..., pa.Table],
    schema: pa.Schema,
    rows: DataFrame,
    mail: DataFrame | None = None,
) -> DataFrame:
    """Call ``work(station, rows)``, or ``work(station, rows, mail)``, on what was sent there."""

    def alone(key, own):
        return work(key[0].as_py(), own)

    def with_mail(key, own, received):
        return work(key[0].as_py(), own, received)

    groups = rows.groupBy("station")
    result = from_arrow_schema(schema)
    if mail is None:
        return groups.applyInArrow(alone, result)
    return groups.cogroup(mail.groupBy("station")).applyInArrow(with_mail, result)


@dataclass(frozen=True)
class Census:
    """Tells each station how often its 64-bit hashes occur in the whole corpus.

    Questions carry the sorted leading ``bits`` of the hashes as gaps. Answers retrace their way
    and carry only counts. Hashes that agree in those bits are counted together, so a count may
    be too high but is never too low.
    """

    network: Network
    bits: int

    @classmethod
    def of(cls, dealt: ShardedCorpus, spare_bits: int) -> "Census":
        """A census in which at most about one hash in ``2 ** spare_bits`` meets another."""
        return cls(dealt.network, min(dealt.total_bytes.bit_length() + spare_bits, 62))

    def counts(self, hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
        """Read the count of each of the hashes that a station asked about from its answers."""
        _, places = np.unique(self.keys(hashes), return_inverse=True)
        return _decode_responses(answers)[places]

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """The part of each hash that is counted."""
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def ask(
        self, station: int, keys: np.ndarray, counts: np.ndarray, hop: int
    ) -> pa.Table:
        """A station's sorted, distinct keys and their counts, as a question to each next stop."""
        targets = keys // -(-(1 << self.bits) // self.network.stations)
        stops = self.network.next_stop(station, targets, hop)
        parts = list(iter_run_slices(stops))
        contents = [
            pack(np.diff(keys[part], prepend=0), counts[part] - 1) for part in parts
        ]
        return _build_messages([stops[part.start] for part in parts], station, contents)


def query_hash_counts(
    census: Census, rows: DataFrame, hashes_of: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """The answers to each station about the hashes that ``hashes_of`` finds in its rows."""

    def ask(station, own):
        return census.ask(
            station, *np.unique(census.keys(hashes_of(own)), return_counts=True), 0
        )

    def pass_on(hop, station, questions):
        keys, counts, _ = _sum_request_counts(questions)
        return census.ask(station, keys, counts, hop)

    legs = [shuffle_to_shards(apply_per_shard(ask, MESSAGE_SCHEMA, rows))]
    for hop in range(1, census.network.hops):
        legs.append(
            shuffle_to_shards(
                apply_per_shard(partial(pass_on, hop), MESSAGE_SCHEMA, legs[-1])
            )
        )
    answers = None
    for questions in reversed(legs):
        answers = shuffle_to_shards(
            apply_per_shard(_build_responses, MESSAGE_SCHEMA, questions, answers)
        )
    return answers


def _sum_request_counts(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys asked about, their summed counts, and each question's places in them."""
    opened = [unpack(content, 2) for content in questions["content"].to_pylist()]
    asked = np.concatenate([np.cumsum(gaps) for gaps, _ in opened])
    keys, places = np.unique(asked, return_inverse=True)
    counts = np.bincount(places, np.concatenate([extra for _, extra in opened]) + 1)
    cuts = sizes_to_offsets([len(gaps) for gaps, _ in opened])[1:-1]
    return keys, counts.astype(np.int64), np.split(places, cuts)


def _build_responses(
    station: int, questions: pa.Table, answers: pa.Table | None = None
) -> pa.Table:
    _, counts, places = _sum_request_counts(questions)
    extra = (counts if answers is None else _decode_responses(answers)) - 1
    return _build_messages(
        questions["sender"], station, [pack(extra[own]) for own in places]
    )


def _decode_responses(answers: pa.Table) -> np.ndarray:
    contents = answers.sort_by("sender")["content"].to_pylist()
    return (
        np.concatenate(
            [np.empty(0, np.int64), *(unpack(one, 1)[0] for one in contents)]
        )
        + 1
    )


def _build_messages(stations, sender: int, contents: list[bytes]) -> pa.Table:
    return pa.table(
        [stations, [sender] * len(contents), contents], schema=MESSAGE_SCHEMA
    )
