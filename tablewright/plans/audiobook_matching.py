"""Find near-duplicate audiobook listings by fuzzy title matching.

Two listings match if they are the same recording (author, narrator and duration) and their titles
differ only in case, accents, whitespace, punctuation, an edition note and at most one typo.
A similarity threshold prevents false matches between short titles such as "Cat" and "Cot".
Numbers, Roman numerals and standalone letters must match exactly because they identify volumes.

Titles are matched on blocking keys rather than compared pairwise, so an author or studio with a
large share of the catalogue does not cause a quadratic blowup.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    lower,
    min_by,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    struct,
    to_json,
    translate,
    upper,
    when,
    xxhash64,
)

from tablewright.functions.text import parse_minutes
from tablewright.operators.hierarchy import connected_components
from tablewright.operators.joins import join_group_aggregates
from tablewright.operators.profiling import list_duplicates
from tablewright.scratch import materialize
from tablewright.sources.files import write_table
from tablewright.sources.inputs import read_input
from tablewright.sources.schemas import AUDIOBOOKS

OUTPUT_COLUMNS = ["row_id", "title", "author", "narrator", "duration"]

_EDITION = r"(?:unabridged|abridged|audiobook)(?:\s+edition|\s+version)?"
EDITION_PATTERN = rf"[(\[]\s*{_EDITION}\s*[)\]]|[-–:,]\s*{_EDITION}[\s.]*\z"

_ROMAN_NUMERAL = r"(?=[clxvi])c{0,3}(?:xc|xl|l?x{0,3})(?:ix|iv|v?i{0,3})"
_WORD_CHAR = r"[^\s\p{Z}\p{P}]|['’]"
VOLUME_PATTERN = (
    rf"\p{{N}}+|(?<!{_WORD_CHAR})(?:{_ROMAN_NUMERAL}|\p{{L}})(?!{_WORD_CHAR})"
)

# Accented Latin letters and their ASCII equivalents, for accent folding.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"

# Minimum fraction of a title's characters that a typo must leave unchanged, at any title length.
MIN_SIMILARITY = 0.75


def normalize_title(title: Column) -> Column:
    """Fold case and accents, and strip edition notes, punctuation and whitespace; null if empty."""
    folded = translate(lower(upper(title)), ACCENTED, UNACCENTED)
    noise_pattern = rf"{EDITION_PATTERN}|[\p{{P}}\p{{Z}}\p{{Cc}}\p{{Cf}}\u0300-\u036f]"
    return nullif(regexp_replace(folded, noise_pattern, ""), lit(""))


def find_near_duplicates(
    listings: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return all listings of books that appear under more than one title spelling.

    ``group_id`` is the book's lowest ``row_id``, and ``canonical_title`` is that listing's title.
    """
    candidates = _candidates(listings.select(*OUTPUT_COLUMNS))
    title_clusters = _cluster_titles(candidates, min_similarity)
    clustered = join_group_aggregates(candidates, title_clusters, ["recording", "key"])
    group_stats = clustered.groupBy("group_id").agg(
        min_by("title", "row_id").alias("canonical_title"),
        count("*").alias("n_listings"),
        count_distinct("title").alias("n_spellings"),
    )
    projected = clustered.select("group_id", *OUTPUT_COLUMNS)
    return join_group_aggregates(
        projected, group_stats.filter(col("n_spellings") > 1), ["group_id"], "inner"
    )


def run_matching(
    spark: SparkSession,
    listings_path: str,
    output_path: str,
    min_similarity: float = MIN_SIMILARITY,
) -> None:
    """Find and write groups of near-duplicate audiobook listings."""
    listings = read_input(
        spark, listings_path, AUDIOBOOKS.only(*OUTPUT_COLUMNS), position="row_id"
    )
    write_table(find_near_duplicates(listings, min_similarity), output_path)


def _candidates(listings: DataFrame) -> DataFrame:
    """Return near-duplicate candidates with their ``recording`` hash and normalized title ``key``.

    Nearly every recording has a single title. Cheap 64-bit hashes filter those out first, so the
    match keys are only computed for the few remaining listings.
    """
    recording_columns = [
        "author",
        "narrator",
        parse_minutes(col("duration")).alias("minutes"),
    ]
    hashed = listings.withColumn("digest", xxhash64(*recording_columns))
    title_hash = xxhash64("title")
    title_stats = hashed.groupBy("digest").agg(
        (F.min(title_hash) != F.max(title_hash)).alias("several")
    )
    candidates = join_group_aggregates(
        hashed, title_stats.filter("several"), ["digest"], "left_semi"
    )

    volume_markers = regexp_extract_all(lower("title"), lit(VOLUME_PATTERN), 0).alias(
        "marks"
    )
    recording_hash = sha2(to_json(struct(*recording_columns, volume_markers)), 256)
    keyed = candidates.withColumns(
        {"recording": recording_hash, "key": normalize_title(col("title"))}
    )
    return materialize(keyed).filter(col("key").isNotNull())


def _cluster_titles(candidates: DataFrame, min_similarity: float) -> DataFrame:
    """Assign a ``group_id`` to each (recording, title key) pair using connected components."""
    titles = candidates.groupBy("recording", "key").agg(F.min("row_id").alias("id"))
    clustered = titles.join(
        connected_components(_find_fuzzy_matches(titles, min_similarity)), "id", "left"
    )
    return clustered.select(
        "recording", "key", coalesce("component", "id").alias("group_id")
    )


def _find_fuzzy_matches(titles: DataFrame, min_similarity: float) -> DataFrame:
    """Return edges between a recording's titles that match after at most one deletion from each.

    This covers a single-character insertion, deletion, substitution or adjacent transposition. For
    each shared variant, a title is linked only to the lowest ID with that variant.
    """
    variants = _hash_deletion_variants(list_duplicates(titles, ["recording"]))
    variants = variants.filter(col("share_left") >= min_similarity).drop("share_left")
    shared_variants = (
        variants.groupBy("recording", "variant")
        .agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
        .filter(col("lowest") < col("highest"))
    )
    matches = join_group_aggregates(
        variants, shared_variants, ["recording", "variant"], "inner"
    )
    return matches.select(col("id").alias("a"), col("lowest").alias("b"))


def _hash_deletion_variants(titles: DataFrame) -> DataFrame:
    """Hash each title key and all of its single-character deletion variants.

    A string's hash is the XOR of its (character, position) hashes. A deletion shifts the following
    characters left by one, so a running XOR gives all variants in time linear in the title length.
    """
    # The appended null is a sentinel: deleting it yields the hash of the unmodified key.
    chars = posexplode(array_append(split("key", ""), None)).alias("place", "letter")

    def hash_char_at(position: Column) -> Column:
        return when(col("letter").isNull(), 0).otherwise(xxhash64("letter", position))

    char_hash = hash_char_at(col("place"))
    shifted_hash = hash_char_at(col("place") - 1)
    running_window = Window.partitionBy("id").orderBy("place")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    with_length = titles.repartition("id").withColumn("length", length("key"))
    similarity = 1 - col("letter").isNotNull().cast("int") / col("length")
    return with_length.select("id", "recording", "length", chars).select(
        "id",
        "recording",
        prefix_hash.bitwiseXOR(suffix_hash).alias("variant"),
        similarity.alias("share_left"),
    )
