"""Entity resolution for free-text location names.

Spellings that differ only in formatting (case, accents, spacing, abbreviations, remarks, street
order) normalize to the same *site*. Text after a comma or dash is treated as a remark only if the
preceding text is also reported on its own and the suffix is not a known street; otherwise it is
the second street of an intersection.

A site is then matched to a more frequently reported reference site if it is

* a **typo**: one typing error away from the reference, with no differing number or cardinal
  direction, and rare enough relative to it to be a plausible error; or
* **truncated**: a prefix of the reference that ends where no complete name would, with the
  reference as its dominant completion.

Each site maps to at most one reference, so unlike in ``cluster_spellings`` a typo between two real
places cannot merge them, and two frequently reported places one letter apart stay separate.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.measures import (
    sum_delay_minutes_or_zero,
    sum_or_zero,
    sum_columns,
)
from layover.functions.places import (
    CARDINAL_DIRECTION_PATTERN,
    build_intersection_name,
    is_intersection_or_station,
    suffix_may_be_remark,
    parse_place_name,
    place_key,
)
from layover.functions.text import optimizer_barrier
from layover.operators.cleaning import has_place
from layover.operators.one_edit import deletion_keys
from layover.operators.place_totals import totals_by_place
from layover.plans.places.spellings import (
    MIN_TYPO_LENGTH,
    count_places,
    most_reported_place,
)
from layover.storage.parallel import repartition_if_small
from layover.storage.scratch import store

# Minimum report count for a site to be a reference that other sites can match.
MIN_REFERENCE_REPORTS = 2
# A typo has at most TYPO_REPORTS reports plus TYPO_SHARE of its reference's report count.
TYPO_REPORTS = 2
TYPO_SHARE = 0.1
# A completion is dominant if it has at least this share of the reports of a prefix's completions.
ENDING_SHARE = 0.8
# A complete name never ends in "and", or in "and" followed by a title such as "St".
TRUNCATED_SUFFIX_PATTERN = r" and(?: \p{L}{1,2})?\z"


def resolve_places(places: DataFrame) -> DataFrame:
    """Add ``resolved_place`` and ``matched_by`` to rows of ``place`` and its ``reports`` count.

    ``matched_by`` is ``itself``, ``form``, ``typo`` or ``cut_off``. Other columns are preserved.
    """
    spellings = store(
        _with_site_keys(places).withColumn("site", F.xxhash64("key")), "spellings"
    )
    sites = store(
        spellings.groupBy("site", "key").agg(
            F.sum("reports").alias("reports"),
            most_reported_place().alias("resolved_place"),
        ),
        "sites",
    )
    eligible_sites = repartition_if_small(sites).filter(
        F.length("key") >= MIN_TYPO_LENGTH
    )
    best_match = F.max(
        F.struct("original", (F.col("rule") == "cut_off").alias("preferred"), "rule")
    )
    matches = (
        _match_typos(eligible_sites)
        .unionByName(_match_truncated_names(eligible_sites))
        .filter("original.reports > reports")
        .groupBy("site")
        .agg(
            best_match["original"]["site"].alias("original"),
            best_match["rule"].alias("rule"),
        )
    )
    default_rule = F.when(
        F.col("place") == F.col("resolved_place"), "itself"
    ).otherwise("form")
    return (
        spellings.join(_resolve_match_chains(matches), "site", "left")
        .withColumn("site", F.coalesce("original", "site"))
        .join(sites.select("site", "resolved_place"), "site")
        .withColumn("matched_by", F.coalesce("rule", default_rule))
        .select(*places.columns, "resolved_place", "matched_by")
    )


def delay_by_resolved_place(reports: DataFrame) -> DataFrame:
    """Aggregate totals per resolved place, and the minutes reported under variant spellings."""
    measures = [F.count("*").alias("reports"), sum_delay_minutes_or_zero()]
    variant_minutes = F.when(F.col("matched_by") != "itself", F.col("delay_minutes"))
    return (
        resolve_places(totals_by_place(reports.filter(has_place()), *measures))
        .groupBy(F.col("resolved_place").alias("place"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("reports").alias("incidents"),
            *sum_columns("delay_minutes"),
            sum_or_zero(variant_minutes).alias("hidden_minutes"),
        )
    )


def place_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reported location or station name, across all services, to its canonical name."""
    return resolve_places(count_places(datasets.reports(spark, data_dir)))


def resolved_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total delay per resolved place across all services and spelling variants."""
    return delay_by_resolved_place(datasets.reports(spark, data_dir))


def _with_site_keys(places: DataFrame) -> DataFrame:
    """Add each spelling's site ``key``, using the other spellings to classify its suffix."""
    parts = F.col("parts")
    head = F.col("parts.head")
    tail = F.col("parts.tail")
    parsed = store(
        places.withColumn("parts", parse_place_name(F.col("place"))), "name-parts"
    )
    standalone_groups = parsed.filter(tail == "").groupBy(
        place_key(head).alias("known_place")
    )
    known_places = standalone_groups.agg(*sum_columns("reports")).filter(
        F.col("reports") >= MIN_REFERENCE_REPORTS
    )
    known_places = store(known_places.select("known_place"), "attested")
    intersections = known_places.filter(F.col("known_place").contains(" and "))
    streets = intersections.select(
        F.explode(F.split("known_place", " and ")).alias("known_street")
    )

    suffix = F.when(tail != "", tail).when(
        ~is_intersection_or_station(head), parts["brackets"]
    )
    is_street = F.col("known_street").isNotNull()
    is_remark = (tail == "") | (
        suffix_may_be_remark(parts) & F.col("known_place").isNotNull()
    )
    with_suffix = (
        parsed.filter(suffix != "")
        .join(known_places, place_key(head) == F.col("known_place"), "left")
        .join(
            store(streets.distinct(), "streets"),
            suffix == F.col("known_street"),
            "left",
        )
        .select(
            *places.columns,
            build_intersection_name(head, F.when(is_street | ~is_remark, suffix)).alias(
                "key"
            ),
        )
    )
    without_suffix = parsed.filter(F.coalesce(suffix, F.lit("")) == "").select(
        *places.columns, head
    )
    return with_suffix.union(without_suffix).withColumn("key", place_key(F.col("key")))


def _match_typos(sites: DataFrame) -> DataFrame:
    """Match sites to references by symmetric deletion of at most one character from each name.

    This covers a single insertion, deletion, substitution or transposition. Reference names are
    also indexed without their last character, which is the one most often dropped.
    """
    text = F.col("text")
    without_last_char = F.left(text, F.length(text) - 1)

    def explode_variants(
        names: DataFrame, is_reference: bool, *variants: Column
    ) -> DataFrame:
        numbers = F.sort_array(F.regexp_extract_all(text, F.lit("([0-9]+)")))
        node = F.struct(
            "site",
            "reports",
            F.lit(is_reference).alias("offered"),
            F.array_join(numbers, " ").alias("numbers"),
            F.regexp_extract_all(text, F.lit(CARDINAL_DIRECTION_PATTERN)).alias(
                "compass"
            ),
        )
        nodes = names.select(optimizer_barrier(node).alias("node"), text)
        return nodes.withColumn("text", F.explode(F.array_distinct(F.array(*variants))))

    reference_variants = explode_variants(
        _reference_names(sites),
        True,
        text,
        without_last_char,
        place_key(without_last_char),
    )
    all_variants = reference_variants.unionByName(
        explode_variants(sites.withColumnRenamed("key", "text"), False, text)
    )
    reference_rank = F.when(
        F.col("offered"), _site_rank_key().withField("compass", F.col("compass"))
    )
    reference = F.col("original").dropFields("compass").alias("original")
    return (
        deletion_keys(all_variants)
        .select("node.*", F.xxhash64("key", "node.numbers").alias("key"))
        .withColumn("original", F.max(reference_rank).over(Window.partitionBy("key")))
        .filter(~F.col("offered"))
        .filter(
            F.col("reports") <= TYPO_REPORTS + TYPO_SHARE * F.col("original.reports")
        )
        .filter(F.size(F.array_except("compass", "original.compass")) == 0)
        .select("site", "reports", reference, F.lit("typo").alias("rule"))
    )


def _match_truncated_names(sites: DataFrame) -> DataFrame:
    text = F.col("text")
    prefix_length = F.col("length")
    ends_mid_word = F.substr(text, prefix_length, F.lit(2)).rlike(r"\p{L}\p{L}")
    ends_before_station = text.endswith(" station") & (
        prefix_length == F.length(text) - len(" station")
    )
    has_truncated_suffix = F.left(text, prefix_length).rlike(TRUNCATED_SUFFIX_PATTERN)
    prefixes = (
        _reference_names(sites)
        .withColumn(
            "length", F.explode(F.sequence(F.lit(MIN_TYPO_LENGTH), F.length(text)))
        )
        .filter(ends_mid_word | ends_before_station | has_truncated_suffix)
        .groupBy(F.xxhash64(place_key(F.left(text, prefix_length))).alias("beginning"))
        .agg(
            F.max(_site_rank_key()).alias("original"),
            F.sum("reports").alias("all_endings"),
        )
        .filter(F.col("original.reports") >= ENDING_SHARE * F.col("all_endings"))
    )
    return sites.join(prefixes, F.col("site") == F.col("beginning")).select(
        "site", "reports", "original", F.lit("cut_off").alias("rule")
    )


def _reference_names(sites: DataFrame) -> DataFrame:
    """Return the ``text`` of each reference site, with intersections in both street orders."""
    reversed_intersection = F.array_join(F.reverse(F.split("key", " and ")), " and ")
    orderings = F.array_distinct(F.array("key", reversed_intersection))
    reference_sites = sites.filter(F.col("reports") >= MIN_REFERENCE_REPORTS)
    return reference_sites.select("site", "reports", F.explode(orderings).alias("text"))


def _site_rank_key() -> Column:
    return F.struct("reports", "site")


def _resolve_match_chains(matches: DataFrame) -> DataFrame:
    """Resolve transitive matches to their root site.

    Report counts strictly increase along a chain, so the loop always terminates.
    """
    while True:
        matches = store(matches, "copies")
        next_hops = matches.selectExpr("site AS original", "original AS beyond")
        if matches.join(next_hops, "original", "left_semi").isEmpty():
            return matches
        matches = matches.join(next_hops, "original", "left").select(
            "site", F.coalesce("beyond", "original").alias("original"), "rule"
        )
