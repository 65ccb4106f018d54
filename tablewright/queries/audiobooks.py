"""Queries over the scraped ``audiobooks`` catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import audiobook_matching, audiobooks
from tablewright.scratch import scratch_path
from tablewright.sources.data_folder import load_table, table_path
from tablewright.sources.schemas import AUDIOBOOKS, SELLER_LISTINGS

RELEASE_DATE = """
    CASE WHEN regexp_full_match(releasedate, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(releasedate, '%d-%m-%y')::DATE END
"""
RUPEES = r"""
    CASE WHEN regexp_full_match(replace(price, ',', ''), 'Free|[0-9]+(\.[0-9]+)?')
         THEN coalesce(try_cast(replace(price, ',', '') AS DOUBLE), 0) END
"""
STARS = r"try_cast(regexp_extract(stars, '^[0-9]+(\.[0-9]+)?') AS DOUBLE)"
RATINGS = (
    "try_cast(regexp_extract(replace(stars, ',', ''), '([0-9]+) rating', 1) AS DOUBLE)"
)
MINUTES = """
    60 * coalesce(try_cast(regexp_extract(duration, '([0-9]+) hr', 1) AS BIGINT), 0)
    + coalesce(try_cast(regexp_extract(duration, '([0-9]+) min', 1) AS BIGINT), 0)
"""
LANGUAGE = "upper(book_language[1]) || lower(book_language[2:])"

_BOOK_PARTITION = "PARTITION BY title, author, narrator, duration, price"


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, AUDIOBOOKS)


def audiobook_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the catalogue into a typed, deduplicated table with prices in dollars."""
    output_dir = scratch_path(spark, "audiobooks")
    return audiobooks.run_clean(spark, table_path(data_dir, AUDIOBOOKS), output_dir)


AUDIOBOOK_CLEAN_JOB_SQL = f"""
    SELECT DISTINCT ON (name, author, narrator, time_mins, price) *
    FROM (
        SELECT row_id,
               title AS name,
               replace(author, 'Writtenby:', '') AS author,
               replace(narrator, 'Narratedby:', '') AS narrator,
               {RELEASE_DATE} AS releasedate,
               {LANGUAGE} AS language,
               {RUPEES} * 0.012 AS price,
               {STARS} AS rating_stars,
               {RATINGS} AS n_ratings,
               {MINUTES} AS time_mins
        FROM audiobooks
        WHERE (releasedate IS NULL OR {RELEASE_DATE} IS NOT NULL)
          AND (price IS NULL OR {RUPEES} IS NOT NULL)
    )
    ORDER BY row_id DESC
"""


def audiobook_latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest release of each audiobook."""
    return audiobooks.get_latest_releases(_load_listings(spark, data_dir))


AUDIOBOOK_LATEST_RELEASE_SQL = f"""
    SELECT row_id, title, author, narrator, releasedate, count(*) OVER ({_BOOK_PARTITION}) AS n_listings
    FROM (SELECT * REPLACE ({RELEASE_DATE} AS releasedate) FROM audiobooks)
    QUALIFY row_number() OVER ({_BOOK_PARTITION} ORDER BY releasedate DESC NULLS LAST, row_id DESC) = 1
"""


def list_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings of audiobooks that appear more than once, ordered by title."""
    return audiobooks.find_duplicate_listings(_load_listings(spark, data_dir))


LIST_DUPLICATES_SQL = f"""
    SELECT row_id, title, author, narrator, duration, price, releasedate,
           count(*) OVER ({_BOOK_PARTITION}) AS n_listings
    FROM audiobooks
    QUALIFY n_listings > 1
"""


def audiobook_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate audiobook listings by fuzzy title matching."""
    return audiobook_matching.find_near_duplicates(_load_listings(spark, data_dir))


def seller_listing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates among manually entered seller listings, treating volumes as distinct."""
    return audiobook_matching.find_near_duplicates(
        load_table(spark, data_dir, SELLER_LISTINGS)
    )


def audiobook_inspection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten random listings from the catalogue and from each of two derived views."""
    return audiobooks.sample_listings(_load_listings(spark, data_dir))


def distinct_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct language values before and after capitalization."""
    return audiobooks.get_language_variants(_load_listings(spark, data_dir))


DISTINCT_LANGUAGES_SQL = f"""
    SELECT 'raw' AS stage, book_language AS language FROM audiobooks
    UNION
    SELECT 'capitalized', {LANGUAGE} FROM audiobooks
"""


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of price, rating count and duration, each with 100 equal-width bins."""
    return audiobooks.histograms(_load_listings(spark, data_dir))


NUMERIC_HISTOGRAMS_SQL = f"""
    WITH measured AS (
        SELECT unnest(['price', 'n_ratings', 'time_mins']) AS measure,
               unnest([{RUPEES}, {RATINGS}, {MINUTES}]) AS x
        FROM audiobooks
    ), ranges AS (
        SELECT measure,
               min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
               max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM measured WHERE x IS NOT NULL GROUP BY measure
    ), counts AS (
        SELECT measure, least(floor(100 * (x - lo) / (hi - lo)), 99)::BIGINT AS bin, count(*) AS n
        FROM measured JOIN ranges USING (measure) WHERE x IS NOT NULL GROUP BY ALL
    )
    SELECT measure, bin,
           lo + bin * (hi - lo) / 100 AS bin_low,
           lo + (bin + 1) * (hi - lo) / 100 AS bin_high,
           coalesce(n, 0) AS frequency
    FROM (SELECT *, unnest(range(100)) AS bin FROM ranges) LEFT JOIN counts USING (measure, bin)
"""
