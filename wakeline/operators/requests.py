"""Batch lookups and searches for viewer requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    try_subtract,
    when,
)

from wakeline.functions.clock import epoch_seconds
from wakeline.functions.columns import ColumnOrName
from wakeline.functions.text import empty_if_null, has_text
from wakeline.operators.joins import balanced_join, measure_for_broadcast
from wakeline.operators.latest import drop_unpositioned
from wakeline.operators.sequences import as_of_join
from wakeline.session import materialize

# Standard callsigns and addresses fit within this length, so all their substrings can be enumerated.
MAX_SHORT_TERM_LENGTH = 8


def _extract_selections(requests: DataFrame, *columns: str) -> DataFrame:
    return requests.filter(has_text("selected_icao24")).select(
        *columns, col("selected_icao24").alias("icao24")
    )


def _prefilter_selected_reports(selections: DataFrame, history: DataFrame) -> DataFrame:
    """Filter the history to the selected aircraft, but only if their keys can be broadcast to avoid a shuffle."""
    selected_keys, can_broadcast = measure_for_broadcast(
        selections.select("icao24").distinct()
    )
    return (
        history.join(broadcast(selected_keys), "icao24", "left_semi")
        if can_broadcast
        else history
    )


def look_up_selections(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Return the current state of each request's selected aircraft, dropping unmatched requests."""
    output_cols = ["icao24", "callsign", "lat", "lon", "on_ground", "time_position"]
    matched = balanced_join(
        _extract_selections(requests, "request_id"),
        view.select(*output_cols),
        ["icao24"],
    )
    return matched.select("request_id", *output_cols)


def get_positions_as_of_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the selected aircraft's latest position among the reports ingested as of each request."""
    selections = _extract_selections(requests, "request_id", "requested_at")
    reports = _prefilter_selected_reports(selections, drop_unpositioned(history))
    sort_key = struct("time_position", "last_contact", "latitude", "longitude")
    return as_of_join(
        selections, reports, "icao24", "requested_at", "ingest_ts", sort_key
    ).select(
        "request_id",
        isnotnull("match").alias("found"),
        "match.time_position",
        col("match.latitude").alias("lat"),
        col("match.longitude").alias("lon"),
        try_subtract(epoch_seconds("requested_at"), "match.time_position").alias(
            "age_seconds"
        ),
    )


def _grams(text: ColumnOrName) -> Column:
    """Extract up to ``MAX_SHORT_TERM_LENGTH`` characters at every offset, including the end, in linear time."""
    # Without this guard, Java would also start a match in the middle of a UTF-16 surrogate pair.
    surrogate_guard = r"(?![\x{DC00}-\x{DFFF}])"
    return regexp_extract_all(
        text, lit(f"(?s){surrogate_guard}(?=(.{{0,{MAX_SHORT_TERM_LENGTH}}}))")
    )


def _short_substrings(text: Column) -> Column:
    def get_prefixes(ngram: Column) -> Column:
        return transform(
            sequence(lit(0), F.length(ngram)),
            lambda length: substring(ngram, 1, length),
        )

    return flatten(transform(array_distinct(_grams(text)), get_prefixes))


def _match_long_terms(aircraft: DataFrame, terms: DataFrame) -> DataFrame:
    """Extract substrings longer than ``MAX_SHORT_TERM_LENGTH`` that match a search term's prefix, cut to its length."""
    term_prefixes = (
        terms.filter(F.length("term") > MAX_SHORT_TERM_LENGTH)
        .select(
            substring("term", 1, MAX_SHORT_TERM_LENGTH).alias("gram"),
            F.length("term").alias("length"),
        )
        .distinct()
    )
    ngrams = (
        aircraft.select(
            "aircraft_no", "on_ground", "rank", explode("texts").alias("text")
        )
        .filter(F.length("text") > MAX_SHORT_TERM_LENGTH)
        .select("*", posexplode(_grams("text")).alias("offset", "gram"))
    )
    return (
        balanced_join(ngrams, term_prefixes, ["gram"])
        .select(
            "aircraft_no",
            "on_ground",
            "rank",
            substring("text", col("offset") + 1, "length").alias("term"),
        )
        .distinct()
        .drop("aircraft_no")
    )


def answer_searches(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Return the match count and top-ranked aircraft for each request's search text and ground filter.

    An inverted index avoids a cross join of requests and aircraft: each aircraft is exploded into its
    matching terms, the results are aggregated per term, and requests are joined on their term.
    """
    searches = requests.select(
        "request_id",
        lower(empty_if_null("search_text")).alias("term"),
        col("hide_ground").eqNullSafe(False).alias("shows_ground"),
    )
    # The latest position sorts first; bitwise NOT reverses the order without overflow.
    sort_key = struct(
        isnull("time_position").alias("untimed"),
        bitwise_not("time_position").alias("age"),
        "icao24",
    )
    aircraft = materialize(
        view.select(
            monotonically_increasing_id().alias("aircraft_no"),
            "on_ground",
            sort_key.alias("rank"),
            array("icao24", lower("callsign")).alias("texts"),
        )
    )
    terms = searches.select("term").distinct()
    short_terms = array_distinct(flatten(transform("texts", _short_substrings)))
    is_airborne = ~col("on_ground")
    term_results = (
        aircraft.select("on_ground", "rank", explode(short_terms).alias("term"))
        .unionByName(_match_long_terms(aircraft, terms))
        .groupBy("term")
        .agg(
            struct(count("*").alias("matches"), F.min("rank").alias("top")).alias(
                "among_all"
            ),
            struct(
                count_if(is_airborne).alias("matches"),
                F.min(when(is_airborne, col("rank"))).alias("top"),
            ).alias("among_airborne"),
        )
        .join(terms, "term", "left_semi")
    )
    result = when(col("shows_ground"), col("among_all")).otherwise(
        col("among_airborne")
    )
    return balanced_join(searches, term_results, ["term"], "left").select(
        "request_id",
        coalesce(result["matches"], lit(0)).alias("matches"),
        result["top"]["icao24"].alias("top_icao24"),
    )
