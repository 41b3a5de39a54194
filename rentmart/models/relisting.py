"""Entity resolution for homes relisted under a new id.

A relisting first appears after its predecessor was last scraped. It has the same room type and a
similar title, and lies in the same or an adjacent grid cell of about 100 metres.

Listings are blocked by location and title tokens. Blocking keys use the full token set and, for the
same host, variants that omit any one token or a short leading or trailing phrase. Within a block,
candidates are ranked by title similarity. Ties are resolved as in bracket matching: each new
listing is paired with the most recently ended one, so the cost stays linear even for a building
with thousands of identical titles. Matching repeats on the unmatched listings until no matches
remain. Each has at most one successor and one predecessor, so a home's ids never overlap in time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    col,
    concat,
    count,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    lower,
    min_by,
    pmod,
    posexplode,
    rank,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    trim,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from rentmart.functions.dates import utc_date
from rentmart.functions.geo import has_valid_coordinates
from rentmart.operators.components import with_component
from rentmart.operators.joins import join_aggregate
from rentmart.operators.ranking import top_per_group, with_running_total
from rentmart.sources.tables import read_table
from rentmart.sources.workspace import checkpoint

# Ignored because hosts often change these words when they rewrite a title.
STOP_WORDS = [
    "a",
    "an",
    "and",
    "at",
    "by",
    "for",
    "in",
    "near",
    "of",
    "on",
    "the",
    "w",
    "with",
]
# Minimum number of title tokens required to match listings across different hosts.
DISTINCTIVE_WORDS = 3
PHRASE_WORDS = 2
CELLS_PER_DEGREE = 800
MIN_SIMILARITY = 0.65
ROUNDING_TOLERANCE = 1e-9


def tokenize_title(title_col: str) -> Column:
    """Split a title into distinct lowercase tokens, preserving order and removing stop words."""
    words = regexp_extract_all(lower(title_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_except(words, lit(STOP_WORDS))


def character_trigrams(words: Column) -> Column:
    """Return the distinct character trigrams of the words, each padded with spaces."""
    padded = concat(lit(" "), array_join(words, " "), lit(" "))
    return array_distinct(regexp_extract_all(padded, lit("(?=(.[^ ].))")))


def title_similarity(words: Column, other_words: Column) -> Column:
    """Return the higher of two titles' word and character-trigram Dice coefficients."""

    def dice(a: Column, b: Column) -> Column:
        return try_divide(2 * size(array_intersect(a, b)), size(a) + size(b))

    trigram_similarity = dice(
        character_trigrams(words), character_trigrams(other_words)
    )
    return greatest(dice(words, other_words), trigram_similarity)


def find_relisting_links(
    listings: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return (id, earlier_id, similarity) for each listing that replaces an earlier one."""
    valid_listings = listings.filter(isnotnull("id"))
    titles = checkpoint(
        valid_listings.filter(has_valid_coordinates(col("latitude"), col("longitude")))
        .select(
            "id",
            "host_id",
            lower(trim("room_type")).alias("room_type"),
            floor(col("latitude") * CELLS_PER_DEGREE).alias("cell_y"),
            floor(col("longitude") * CELLS_PER_DEGREE).alias("cell_x"),
            tokenize_title("name").alias("words"),
        )
        .distinct()
    ).withColumn("title", xxhash64("words"))
    day = unix_date(utc_date("scraped_at"))
    date_ranges = valid_listings.groupBy("id").agg(
        array(F.min(day), F.max(day)).alias("life")
    )
    members = _build_candidate_blocks(titles).join(date_ranges, "id")
    events = members.select("*", posexplode("life").alias("ends", "day")).drop("life")
    # "lead" is +day for start events and -day for end events, so a pair sums to its gap in days.
    unmatched = checkpoint(
        events.withColumn("lead", col("day") * (1 - 2 * col("ends")))
    )

    # Identical token sets have the maximum similarity, so match them first without scoring titles.
    exact_pairs = unmatched.select("block", "whole", "whole", lit(1.0))
    exact_pairs = exact_pairs.toDF(
        "block", "title", "earlier_title", "similarity"
    ).distinct()
    exact_links, unmatched = _match_iteratively(unmatched, exact_pairs, "whole")
    fuzzy_links, _ = _match_iteratively(
        unmatched, _find_similar_titles(unmatched, titles, min_similarity), "title"
    )
    template = titles.select(
        "id", col("id").alias("earlier_id"), lit(1.0).alias("similarity")
    )
    links = reduce(DataFrame.unionByName, exact_links + fuzzy_links, template.limit(0))
    return links.filter(col("similarity") >= min_similarity)


def match_relisted_homes(listings: DataFrame) -> DataFrame:
    """Map each listing id to its ``home_id``, the id under which the home was first scraped.

    ``home_listings`` is the home's number of listing ids. To count each home once, filter out rows
    where ``is_relisting`` is true.
    """
    valid_listings = listings.filter(isnotnull("id"))
    first_seen = valid_listings.groupBy("id").agg(F.min("scraped_at").alias("at"))
    members = with_component(
        first_seen, "id", find_relisting_links(listings).drop("similarity")
    )
    homes = members.groupBy("component").agg(
        min_by("id", struct("at", "id")).alias("home_id"),
        count("*").alias("home_listings"),
    )
    return join_aggregate(members, homes, ["component"]).select(
        col("id").alias("listing_id"),
        "home_id",
        "home_listings",
        (col("id") != col("home_id")).alias("is_relisting"),
    )


def run_relisted_home_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a shared home id to all listings of the same home so they can be deduplicated."""
    return match_relisted_homes(read_table(spark, data_dir, "listings"))


def _build_candidate_blocks(titles: DataFrame) -> DataFrame:
    """Return (block, id, title, whole) for blocks with more than one listing.

    ``whole`` is an order-independent hash of all the title's tokens.
    """

    def xor_hash(words: Column) -> Column:
        zero = lit(0).cast("long")
        return aggregate(words, zero, lambda acc, w: acc.bitwiseXOR(xxhash64(w)))

    words, full_hash = col("words"), col("whole")
    phrases = [
        xor_hash(F.slice(words, start, PHRASE_WORDS)) for start in (1, -PHRASE_WORDS)
    ]
    omitted = concat(transform(words, lambda w: xxhash64(w)), array(lit(0), *phrases))
    variants = array_remove(transform(omitted, lambda h: full_hash.bitwiseXOR(h)), 0)
    host_keys = when(
        isnotnull("host_id"), transform(variants, lambda h: xxhash64(h, "host_id"))
    )
    cross_host_keys = when(size(words) >= DISTINCTIVE_WORDS, array(full_hash))
    signatures = titles.withColumn("whole", xor_hash(words)).withColumn(
        "signature", explode(flatten(array_compact(array(host_keys, cross_host_keys))))
    )
    # Assign each cell to the four 2x2 tiles that contain it, so adjacent cells share a tile.
    for axis in ("cell_y", "cell_x"):
        signatures = signatures.withColumn(
            axis, explode(sequence(col(axis), col(axis) + 1))
        )
    block_key = xxhash64("signature", "room_type", "cell_y", "cell_x").alias("block")
    members = signatures.select(block_key, "id", "title", "whole")
    blocks = members.groupBy("block").agg(
        (F.min("id") != F.max("id")).alias("is_shared")
    )
    candidates = join_aggregate(members, blocks.filter("is_shared"), ["block"])
    return candidates.select(*members.columns).distinct()


def _find_similar_titles(
    events: DataFrame, titles: DataFrame, min_similarity: float
) -> DataFrame:
    """Return (block, title, earlier_title, similarity) for similar titles in a valid time order.

    Uses prefix filtering. Two sets with a Dice coefficient of t share at least a fraction t of the
    smaller set and t / (2 - t) of the larger. With tokens sorted by ascending frequency, their
    rarest common token is therefore in a short prefix of both, so only titles whose prefixes share
    a word or trigram need to be scored.
    """
    bounds = events.groupBy("block", (1 - col("ends")).alias("ends")).agg(
        F.max("lead").alias("reach")
    )
    eligible = join_aggregate(events, bounds, ["block", "ends"]).filter(
        "lead + reach > 0"
    )
    tokenized = checkpoint(
        eligible.join(titles, ["id", "title"])
        .select("block", "ends", "title", "words")
        .distinct()
    )
    token_sets = array("words", character_trigrams(col("words")))
    tokens = tokenized.select("*", posexplode(token_sets).alias("kind", "set")).select(
        "block",
        "ends",
        "title",
        "kind",
        size("set").alias("n"),
        explode("set").alias("token"),
    )
    token_keys = ["block", "kind", "token"]
    window = Window.partitionBy("block", "ends", "title", "kind").orderBy(
        "count", "token"
    )
    suffix_ratio = (col("n") - row_number().over(window) + 1) / col(
        "n"
    ) + ROUNDING_TOLERANCE
    long_prefixes = checkpoint(
        join_aggregate(tokens, tokens.groupBy(*token_keys).count(), token_keys)
        .select(*token_keys, "ends", "title", suffix_ratio.alias("rest"))
        .filter(col("rest") * (2 - min_similarity) >= min_similarity)
    )
    short_prefixes = long_prefixes.filter(col("rest") >= min_similarity)

    def join_on_token(later: DataFrame, earlier: DataFrame) -> DataFrame:
        earlier = earlier.filter("ends = 1").select(
            *token_keys, col("title").alias("earlier_title")
        )
        joined = later.filter("ends = 0").join(earlier, token_keys)
        return joined.select("block", "title", "earlier_title")

    words, earlier_words = (
        tokenized.filter(col("ends") == side).drop("ends") for side in (0, 1)
    )
    earlier_words = earlier_words.toDF("block", "earlier_title", "earlier_words")
    similarity = title_similarity(col("words"), col("earlier_words")).alias(
        "similarity"
    )
    return checkpoint(
        join_on_token(long_prefixes, short_prefixes)
        .union(join_on_token(short_prefixes, long_prefixes))
        .distinct()
        .join(words, ["block", "title"])
        .join(earlier_words, ["block", "earlier_title"])
        .select("block", "title", "earlier_title", similarity)
        .filter(col("similarity") >= min_similarity)
    )


def _match_iteratively(
    unmatched: DataFrame, pairs: DataFrame, title_col: str
) -> tuple[list[DataFrame], DataFrame]:
    """Link listings whose ``title_col`` values appear in ``pairs`` until no candidates remain.

    Returns the links from each iteration and the start and end events that are still unmatched.
    """
    results = []
    # Bucket gaps on a log scale and break ties by hash, so listings don't all contend for one id.
    order_by = [floor(log2("gap")), xxhash64("id", "earlier_id"), "id", "earlier_id"]
    while not (
        candidates := _select_best_candidates(
            unmatched.withColumn("title", col(title_col)), pairs
        )
    ).isEmpty():
        links = _link_to_predecessors(candidates)
        for id_col in ("id", "earlier_id"):
            links = top_per_group(links, [id_col], order_by, 1).drop("rank")
        links = checkpoint(links.drop("gap"))
        results.append(links)
        matched = links.select("id", lit(0)).union(links.select("earlier_id", lit(1)))
        unmatched = checkpoint(
            unmatched.join(matched.toDF("id", "ends"), ["id", "ends"], "left_anti")
        )
    return results, unmatched


def _select_best_candidates(unmatched: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each start and end event to the buckets of its most similar remaining candidates.

    Within a bucket (``lane``), all pairs of start and end titles have the same similarity. A title
    shares a bucket with about as many listings of less frequent titles as it has itself, so that
    they can be matched in one iteration.
    """
    title_stats = unmatched.groupBy("block", "title", "ends").agg(
        F.max("lead").alias("reach"), count("*").alias("n")
    )
    later, earlier = (
        title_stats.filter(col("ends") == side).drop("ends") for side in (0, 1)
    )
    earlier = earlier.toDF("block", "earlier_title", "earlier_reach", "earlier_n")
    hub_is_earlier = col("earlier_n") >= col("n")
    hub_title = when(hub_is_earlier, col("earlier_title")).otherwise(col("title"))
    candidate_count = F.sum(least("n", "earlier_n")).over(Window.partitionBy("hub"))
    salt = pmod(xxhash64("title", "earlier_title"), "n_lanes")
    sides = [
        struct(
            lit(side).alias("ends"),
            col(title_col).alias("title"),
            col(bound_col).alias("reach"),
        )
        for side, title_col, bound_col in (
            (0, "title", "earlier_reach"),
            (1, "earlier_title", "reach"),
        )
    ]
    buckets = (
        pairs.join(later, ["block", "title"])
        .join(earlier, ["block", "earlier_title"])
        .filter("reach + earlier_reach > 0")
        .withColumn("hub", xxhash64("block", "similarity", hub_is_earlier, hub_title))
        .withColumn("n_lanes", ceil(candidate_count / greatest("n", "earlier_n")))
        .withColumn("lane", xxhash64("hub", salt))
        .select("block", "lane", "similarity", inline(array(*sides)))
        .groupBy("block", "lane", "similarity", "title", "ends")
        .agg(F.max("reach").alias("reach"))
    )
    similarity_window = Window.partitionBy("id", "ends").orderBy(desc("similarity"))
    return checkpoint(
        unmatched.join(buckets, ["block", "title", "ends"])
        .filter("lead + reach > 0")
        .withColumn("rank", rank().over(similarity_window))
        .filter("rank = 1")
        .select("lane", "similarity", "id", "ends", "day", "lead")
        .distinct()
    )


def _link_to_predecessors(candidates: DataFrame) -> DataFrame:
    """Pair start events with earlier end events in the same bucket.

    Returns (id, earlier_id, similarity, gap).
    """
    id_hash = F.hash("id")
    salted_time = (col("day") * 2 + col("ends")) * 16 + shiftright(id_hash, 28)
    events = candidates.withColumns(
        {"place": struct(salted_time, id_hash, "id"), "step": 2 * col("ends") - 1}
    )
    # As in bracket matching, end events alternate with their matching starts at each stack depth.
    running_totals = with_running_total(events, ["lane"], "place", "step", salted_time)
    depth = (col("total_before") + col("ends")).alias("depth")
    with_depth = checkpoint(running_totals.select(*events.columns, depth))
    end_counts = with_running_total(
        with_depth, ["lane", "depth"], "place", "ends", salted_time
    )
    id_aggs = [
        F.max(when(col("ends") == side, col("id"))).alias(name)
        for side, name in enumerate(("id", "earlier_id"))
    ]
    return (
        end_counts.groupBy("lane", "depth", col("total_before") + col("ends"))
        .agg(
            *id_aggs,
            F.max("similarity").alias("similarity"),
            F.sum("lead").alias("gap"),
        )
        .select("id", "earlier_id", "similarity", "gap")
        .dropna()
    )
