"""Enrich the movie dimension with JSON documents from the detail service.

Fetching happens outside Spark: the fetcher takes a work list and lands its responses. A *document*
is a row of :data:`DOCUMENT_COLUMNS`, from the cache or from a response. A "not found" response is
also stored as a document, so the ID is not requested again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions import documents as json
from reelmart.functions.dates import year_of_iso_date
from reelmart.functions.numeric import safe_cast
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.ranking import first_per_group

DOCUMENT_COLUMNS = ["tmdb_id", "fetch_status", "response_id", "payload"]

# Top-level document fields stored in the warehouse, with their types.
FIELDS = {
    "title": "string",
    "release_date": "string",
    "original_language": "string",
    "popularity": "double",
    "budget": "bigint",
    "revenue": "bigint",
    "status": "string",
    "vote_average": "double",
    "vote_count": "bigint",
}

# Maps each output column to the document array whose first name it stores.
FIRST_NAME_FIELDS = {
    "primary_company": "production_companies",
    "primary_country": "production_countries",
}

_USABLE_STATUS = "if(http_status = 404, 'not_found', 'ok')"


def classify(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and label each ``ok`` (with payload), ``not_found`` or ``failed``."""
    status = F.when(_is_usable(), F.expr(_USABLE_STATUS)).otherwise("failed")
    return (
        responses.dropDuplicates(["response_id"])
        .withColumn("fetch_status", status)
        .withColumn("payload", F.expr("if(fetch_status = 'ok', body, NULL)"))
        .drop("body")
    )


def get_usable_responses(responses: DataFrame) -> DataFrame:
    """Return ``ok`` and ``not_found`` responses as documents with their ``fetched_sec``."""
    return _filter_without_pushdown(responses, _is_usable()).selectExpr(
        "tmdb_id",
        f"{_USABLE_STATUS} AS fetch_status",
        "response_id",
        "if(http_status = 404, NULL, body) AS payload",
        "fetched_sec",
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return unusable responses, deduplicated but otherwise unchanged."""
    return responses.filter(~_is_usable()).dropDuplicates(["response_id"])


def deduplicate_responses(
    usable_responses: DataFrame, latest: bool = False
) -> DataFrame:
    """Keep the earliest usable response per ID, or the most recent if ``latest`` is set."""
    direction = F.desc if latest else F.asc
    order_by = [direction("fetched_sec"), direction("response_id")]
    return first_per_group(usable_responses, ["tmdb_id"], order_by)


def readable_documents(files: DataFrame) -> DataFrame:
    """Convert rows of ``tmdb_id`` and ``payload`` to documents, dropping malformed payloads."""
    readable = _filter_without_pushdown(
        files.select("tmdb_id", "payload"), json.is_json_object("payload")
    )
    parsed = readable.select(
        "*", json.extract_json_fields("payload", fetch_status="string")
    )
    return parsed.selectExpr(
        "tmdb_id",
        "coalesce(fetch_status, 'ok') AS fetch_status",
        "bigint(NULL) AS response_id",
        "payload",
    )


def merge_documents(cached: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one document per ID, preferring the cached one, then the earliest fetched."""
    unioned = cached.unionByName(
        get_usable_responses(responses), allowMissingColumns=True
    )
    return deduplicate_responses(unioned).select(DOCUMENT_COLUMNS)


def get_linked_movies(dim_movie: DataFrame) -> DataFrame:
    """Return the dimension rows that have a detail service ID."""
    return dim_movie.filter("tmdbId IS NOT NULL")


def get_required_ids(dim_movie: DataFrame) -> DataFrame:
    """Return each ``tmdb_id`` in the dimension with the number of ``movies`` referencing it."""
    return (
        get_linked_movies(dim_movie)
        .groupBy(F.expr("tmdbId AS tmdb_id"))
        .agg(F.expr("count(DISTINCT movie_key) AS movies"))
    )


def get_pending_ids(
    required_ids: DataFrame, files: DataFrame, refresh: bool = False
) -> DataFrame:
    """Return the IDs to fetch, each with a reason. With ``refresh``, return all required IDs."""
    cache_status = files.select(
        "tmdb_id", json.is_json_object("payload").alias("readable")
    )
    reason = "if(readable IS NULL, 'missing', if(readable, 'refresh', 'unreadable'))"
    candidates = required_ids.join(cache_status, "tmdb_id", "left").selectExpr(
        "tmdb_id", f"{reason} AS reason", "movies"
    )
    return candidates if refresh else candidates.filter("reason != 'refresh'")


def flatten_payload(
    documents: DataFrame, *names: str, lenient: bool = False
) -> DataFrame:
    """Replace ``payload`` with typed columns from :data:`FIELDS` and :data:`FIRST_NAME_FIELDS`.

    With ``lenient``, names taken from arrays are trimmed and may be plain array elements.
    """
    scalar_fields = [name for name in names if name not in FIRST_NAME_FIELDS]
    array_fields = {
        name: FIRST_NAME_FIELDS[name] for name in names if name in FIRST_NAME_FIELDS
    }
    extract_name = json.first_name_or_text if lenient else json.first_name
    passthrough_columns = [
        column for column in documents.columns if column != "payload"
    ]
    payload = json.quote_decimal_fields(
        "payload", [n for n in scalar_fields if FIELDS[n] == "bigint"]
    )
    payload = json.mark_leading_list_strings(payload, list(array_fields.values()))
    types = dict.fromkeys(scalar_fields, "string") | dict.fromkeys(
        array_fields.values(), json.STRING_ARRAY_TYPE
    )
    parsed = documents.select(
        *passthrough_columns, json.extract_json_fields(payload, **types)
    )
    return parsed.withColumns(
        {name: safe_cast(name, FIELDS[name]) for name in scalar_fields}
        | {name: extract_name(field) for name, field in array_fields.items()}
    ).select(*passthrough_columns, *names)


def flatten(documents: DataFrame) -> DataFrame:
    """Flatten documents into 13 ``tmdb_`` columns. Text is unchanged; invalid numbers become null."""
    flattened = flatten_payload(documents, *FIELDS, *FIRST_NAME_FIELDS)
    prefixed = [
        f"{name} AS tmdb_{name}"
        for name in ("fetch_status", *FIELDS, *FIRST_NAME_FIELDS)
    ]
    return flattened.selectExpr("tmdb_id", *prefixed)


def with_details(dim_movie: DataFrame, flattened: DataFrame) -> DataFrame:
    """Join each movie's flattened document and fill missing release years from its release date."""
    lookup = flattened.selectExpr("tmdb_id AS tmdbId", "*")
    joined = join_lookup(dim_movie.drop(*flattened.columns), lookup, "tmdbId", "left")
    year = F.coalesce("release_year", year_of_iso_date("tmdb_release_date"))
    return joined.withColumn("release_year", year)


def _is_usable() -> Column:
    succeeded = F.expr("coalesce(http_status BETWEEN 200 AND 399, false)")
    return F.expr("http_status <=> 404") | (succeeded & json.is_json_object("body"))


def _filter_without_pushdown(rows: DataFrame, predicate: Column) -> DataFrame:
    """Filter on an expensive predicate, blocking pushdown below the joins that reduce ``rows``."""
    return (
        rows.withColumn("passes", F.explode(F.array(predicate)))
        .filter("passes")
        .drop("passes")
    )
