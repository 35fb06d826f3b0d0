"""Line deduplication with a deletion-neighbourhood join, using only DataFrame functions.

Two lines are within k edits exactly when deleting suitable characters, at most k from each, leaves
the same variant (Bocek, Hunt and Stiller, 2007). Variant hashes serve as join keys. Each line is
compared with the earliest line that shares a variant, and the later one is removed.

Two lossless filters limit the number of variants. Exact duplicates are first reduced to their
earliest occurrence. Lines that share no segment with another line are then skipped, since k edits
always leave one of k + 1 segments intact.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    btrim,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from wanderlake.llm.corpus import ASCII_SPACES, document_key
from wanderlake.llm.rejoining import Join, make_document_join
from wanderlake.llm.steps import save
from wanderlake.operators.skew import salted_join

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_CHUNK_KEYS = ["line_id", "start"]


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, piece_chars: int = 16_384
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original `n_lines` and `removed_lines`.

    A line is removed if any earlier input line, retained or not, is within `max_edits` code point
    insertions, deletions or substitutions. Lines are split on line feeds, numbered from 0, and
    ordered by `doc_id` (nulls first, ties broken by text hash), then by line number. Blank lines
    are always retained. Null text stays null and has no lines. Duplicate rows count as one document
    and get the same result. Empty input returns no rows.

    Line length is unlimited, but a line that shares a segment has about length ** `max_edits`
    variants. These are hashed in chunks of `piece_chars` characters, which limits how much of a
    line one task processes and does not affect the result.
    """
    if max_edits < 0 or piece_chars < 1:
        raise ValueError(
            "max_edits must not be negative, and piece_chars must be at least 1"
        )
    texts = docs.select(document_key(), "text")
    join = make_document_join(docs)
    lines = save(_fingerprint_lines(texts, max_edits), "lines")
    earliest = F.min(struct("place", "segments")).alias("earliest")
    distinct = lines.groupBy(*_DIGEST_COLUMNS).agg(count("*").alias("n_rows"), earliest)
    distinct = save(
        distinct.select(*_DIGEST_COLUMNS, "n_rows", "earliest.*"), "distinct-lines"
    )

    duplicates = distinct.filter("n_rows > 1").selectExpr(
        *_DIGEST_COLUMNS, "n_rows", "place AS earliest"
    )
    occurrences = salted_join(
        lines.drop("segments"), duplicates, _DIGEST_COLUMNS, ["place"]
    )
    removed = occurrences.filter("place > earliest").select("place")
    if max_edits:
        candidates = _find_candidate_lines(distinct, texts, join)
        removed = removed.union(
            _find_near_duplicates(candidates, max_edits, piece_chars)
        )
    line_numbers = save(_group_line_numbers(removed), "removed-lines")
    return _remove_marked_lines(join(texts, line_numbers, how="left"))


def _fingerprint_lines(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the position (`place`), 128-bit digest and hashed `segments` of non-blank lines."""
    lines = texts.select("doc", posexplode(split("text", "\n")).alias("number", "line"))
    non_blank = lines.filter(btrim("line", lit(ASCII_SPACES)) != "")
    return non_blank.withColumn("length", length("line")).select(
        struct("doc", "number").alias("place"),
        *(xxhash64(lit(name), "line").alias(name) for name in _DIGEST_COLUMNS),
        _segment_hashes(max_edits).alias("segments"),
    )


def _segment_hashes(max_edits: int) -> Column:
    """Hash segments of `line` so that any two lines within `max_edits` share at least one hash.

    The shorter line of a pair is split into even segments. The longer line hashes every substring
    that the edits could have shifted the first intact segment to (Li, Deng, Wang and Feng, 2011).
    """
    hashes = []
    for len_diff in range(max_edits + 1):
        shorter_len = f"(length - {len_diff}L)"
        for index in range(max_edits + 1):
            start, end = (
                f"{shorter_len} * {n} div {max_edits + 1}" for n in (index, index + 1)
            )
            n_later = max_edits - index
            for shift in range(
                max(-index, len_diff - n_later), min(index, len_diff + n_later) + 1
            ):
                segment = (
                    f"substring(line, int({start} + {shift + 1}), int({end} - {start}))"
                )
                hashes.append(expr(f"xxhash64({shorter_len}, {index}, {segment})"))
    return array(*hashes)


def _find_candidate_lines(
    distinct: DataFrame, texts: DataFrame, join: Join
) -> DataFrame:
    """Return the `line_id`, `place` and `line` of each distinct line that shares a segment."""
    segments = distinct.select("place", explode("segments").alias("segment"))
    counts = segments.groupBy("segment").agg(count("*").alias("n_rows"))
    shared = save(counts.filter("n_rows > 1"), "shared-segments")
    positions = salted_join(
        segments, shared.hint("shuffle_hash"), ["segment"], ["place"]
    )
    line_numbers = save(_group_line_numbers(positions), "suspect-places")

    split_docs = join(texts, line_numbers).withColumn("lines", split("text", "\n"))
    exploded = split_docs.select("doc", "lines", explode("numbers").alias("number"))
    line = col("lines")[col("number")]
    candidates = exploded.select(
        struct("doc", "number").alias("place"), line.alias("line")
    )
    line_id = monotonically_increasing_id()
    return save(candidates.distinct().withColumn("line_id", line_id), "suspects")


def _explode_characters(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per `character`, with its 1-based position in the line as `at`.

    Position 0 is a sentinel with no character.
    """
    exploded = posexplode(concat(array(lit("")), split("piece", "")))
    characters = chunks.select("*", exploded.alias("offset", "character")).drop("piece")
    valid_chars = characters.filter("offset > 0 OR start = 0")
    return valid_chars.withColumn("at", col("start") + col("offset"))


def _compute_deletion_hashes(
    candidates: DataFrame, max_edits: int, chunk_size: int
) -> DataFrame:
    """Return the full-line hash (`intact`) and deletion hash deltas for each character.

    `change_<n>` is the XOR delta when the character is deletion n. Running XORs are computed within
    line chunks, which are distributed across tasks. Each chunk of a long line gets carry-in values:
    the XOR of the following chunks for the deltas, and of all other chunks for `intact`.
    """

    def shifted_hash(n_deleted: int) -> Column:
        char_hash = xxhash64(col("at") - n_deleted, "character")
        return when(col("at") > 0, char_hash).otherwise(0)

    terms = {
        f"change_{n}": shifted_hash(n).bitwiseXOR(shifted_hash(n + 1))
        for n in range(max_edits)
    }
    terms["intact"] = shifted_hash(0)

    def running_xor(name: str, term: Column | str, desc_window: WindowSpec) -> Column:
        end = Window.unboundedFollowing if name == "intact" else Window.currentRow
        return bit_xor(term).over(
            desc_window.rowsBetween(Window.unboundedPreceding, end)
        )

    def chunk_lines(lines: DataFrame) -> DataFrame:
        chunk_array = regexp_extract_all("line", lit(f"(?s).{{1,{chunk_size}}}+"), 0)
        exploded = lines.select(
            "line_id", posexplode(chunk_array).alias("number", "piece")
        )
        return exploded.selectExpr(
            "line_id", f"number * {chunk_size} AS start", "piece"
        )

    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    long_line_chunks = chunk_lines(
        candidates.filter(length("line") > chunk_size)
    ).repartition(n_partitions, *_CHUNK_KEYS)
    xor_aggs = (bit_xor(term).alias(name) for name, term in terms.items())
    line_window = Window.partitionBy("line_id").orderBy(desc("start"))
    carry_cols = {
        name: running_xor(name, name, line_window).bitwiseXOR(col(name))
        for name in terms
    }
    carries = save(
        _explode_characters(long_line_chunks)
        .groupBy(_CHUNK_KEYS)
        .agg(*xor_aggs)
        .withColumns(carry_cols),
        "carries",
    )

    chunks = (
        chunk_lines(candidates)
        .join(carries, _CHUNK_KEYS, "left")
        .fillna(0, list(terms))
    )
    chunk_window = Window.partitionBy(_CHUNK_KEYS).orderBy(desc("at"))
    *suffix_xors, line_hash = (
        running_xor(name, term, chunk_window).bitwiseXOR(col(name))
        for name, term in terms.items()
    )
    return _explode_characters(chunks.repartition(n_partitions, *_CHUNK_KEYS)).select(
        "line_id",
        "at",
        line_hash.alias("intact"),
        *(
            suffix.bitwiseXOR(shifted_hash(n + 1)).alias(f"change_{n}")
            for n, suffix in enumerate(suffix_xors)
        ),
    )


def _generate_deletion_variants(
    candidates: DataFrame, max_edits: int, chunk_size: int
) -> DataFrame:
    """Return every `variant` hash and its deletion positions (`gaps`) for each `line_id`.

    A string's hash is the XOR of its (position, character) hashes. Deleting a character changes it
    by a running XOR over the rest of the line, so variant strings are never materialized.
    """
    deletions = _compute_deletion_hashes(candidates, max_edits, chunk_size)
    variants = frontier = deletions.selectExpr(
        "line_id",
        "if(at > 0, intact ^ change_0, intact) AS variant",
        "if(at > 0, array(at - 1), array()) AS gaps",
    )
    for n in range(1, max_edits):
        gap = f"at - {n + 1}"
        extended = frontier.join(deletions, "line_id").filter(
            f"{gap} >= get(gaps, {n - 1})"
        )
        frontier = extended.selectExpr(
            "line_id",
            f"variant ^ change_{n} AS variant",
            f"array_append(gaps, {gap}) AS gaps",
        )
        variants = variants.union(frontier)
    return save(variants, "variants")


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, chunk_size: int
) -> DataFrame:
    """Return the `place` of each candidate line within `max_edits` of an earlier one.

    A deletion at the same position in both lines counts as one substitution. Any other deletion
    counts as a separate edit. Lines with the same variant, substitutions and number of unpaired
    deletions are interchangeable for matching, so only the earliest is joined and the number of
    pairs grows linearly.
    """
    variants = _generate_deletion_variants(candidates, max_edits, chunk_size)
    variant_stats = variants.groupBy("variant").agg(
        count("*").alias("n_rows"),
        (F.min("line_id") < F.max("line_id")).alias("several"),
    )
    shared = save(variant_stats.filter("several").drop("several"), "shared-variants")
    matches = salted_join(
        variants, shared.hint("shuffle_hash"), ["variant"], ["line_id"]
    )

    substitutions = "filter(gaps, (gap, n) -> getbit(choice, n) = 1)"
    positions = candidates.select("line_id", "place", length("line").alias("n_rows"))
    edit_patterns = (
        salted_join(matches.drop("n_rows"), positions, ["line_id"], ["gaps"])
        .withColumn(
            "choice", expr("explode(sequence(0, shiftleft(1, size(gaps)) - 1))")
        )
        .selectExpr(
            f"xxhash64(variant, {substitutions}) AS pattern",
            "size(gaps) - bit_count(choice) AS n_own",
            "struct(place, line_id, gaps) AS later",
        )
    )
    edit_patterns = save(edit_patterns, "readings")
    earliest = edit_patterns.groupBy("pattern", "n_own").agg(
        F.min("later").alias("earlier")
    )
    counts = edit_patterns.groupBy("pattern").agg(count("*").alias("n_rows"))
    pairs = (
        salted_join(
            edit_patterns.drop("n_own"), earliest, ["pattern"], ["later"], counts=counts
        )
        .filter(
            f"earlier.place < later.place AND size(later.gaps) + n_own <= {max_edits}"
        )
        .groupBy(
            col("earlier.line_id").alias("a_id"), col("later.line_id").alias("b_id")
        )
        .agg(
            expr(
                "min(struct(later.place, later.gaps, earlier.gaps AS other_gaps)) AS how"
            )
        )
    )
    # The join key can be skewed: one line may be the earliest match for many, as in templated text.
    pairs = save(pairs, "line-pairs")
    pair_counts = pairs.groupBy("a_id").agg(count("*").alias("n_rows"))
    a, b = (
        candidates.selectExpr(f"line_id AS {side}_id", f"line AS {side}")
        for side in "ab"
    )
    text_pairs = salted_join(pairs, a, ["a_id"], ["b_id"], counts=pair_counts).join(
        b, "b_id"
    )
    return _verify_pairs(text_pairs.select("a", "b", "how.*"), max_edits).select(
        "place"
    )


def _verify_pairs(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Filter to pairs within `max_edits`, computing edit distance only between the outer gaps."""
    with_bounds = pairs.selectExpr(
        "*",
        "array_min(concat(gaps, other_gaps)) AS head",
        "length(b) - size(gaps) - array_max(concat(gaps, other_gaps)) AS tail",
    )
    a, b = (
        f"substring({line}, head + 1, length({line}) - head - tail)" for line in "ab"
    )
    ends_match = "left(a, head) = left(b, head) AND right(a, tail) = right(b, tail)"
    return with_bounds.filter(
        f"{ends_match} AND levenshtein({a}, {b}, {max_edits}) >= 0"
    )


def _group_line_numbers(positions: DataFrame) -> DataFrame:
    line_numbers = sort_array(collect_set("place.number")).alias("numbers")
    return positions.groupBy(col("place.doc").alias("doc")).agg(line_numbers)


def _remove_marked_lines(marked_docs: DataFrame) -> DataFrame:
    split_docs = marked_docs.withColumn("lines", split("text", "\n"))
    retained_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), numbers), n -> lines[n])"
    )
    return split_docs.selectExpr(
        "doc.doc_id",
        rf"if(numbers IS NULL, text, array_join({retained_lines}, '\n')) AS text",
        "if(text IS NULL, 0, size(lines)) AS n_lines",
        "coalesce(numbers, array()) AS removed_lines",
    )
