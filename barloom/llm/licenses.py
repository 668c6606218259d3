"""Licence detection by sparse TF-IDF cosine similarity, with directory inheritance, using only DataFrame functions.

Each file is split into passages: its sentences, lines, paragraphs and comment blocks, the runs of licence-like
text that span them, and its full text. Each passage is compared with the templates through an inverted index. A
file with no match of its own inherits from the licence file in the nearest ancestor directory that has one.

Inverse document frequencies come from the templates, so a file's match never depends on the other files.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    broadcast,
    call_function,
    char_length,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    left,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    spark_partition_id,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from barloom.llm.columns import attach, let, find_matches
from barloom.llm.license_templates import STANDARD_TEMPLATES
from barloom.operators.selection import with_column_evaluated_once
from barloom.scratch import materialize

UNRECOGNISED = "NOASSERTION"
MAX_INDEX_ENTRIES = 1_000_000

_TERM = r"[0-9]+(?:\.[0-9]+)?|[a-z\u00df-\u1fff\u3040-\ud7ff]+"
_LICENSE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/.]*(?:\.[0-9])?)?(?:\.(?:txt|md|rst|lesser|lib))?$"
_SENTENCE_END = r"[.!?] |\n"
_COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/\*|\*|--|;|%).*+\R?){2,}+"
_COMMENT_DELIMITER = r"""/\*|\*/|<!--|-->|"{3}|'{3}"""
_PARAGRAPH_END = r"\n\s*\n"
# These occur in nearly every text, so they are chosen last as key terms. They are scored like any other term.
_STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with".split()
)


class TemplateIndex:
    """Templates as unit vectors of ``(1 + ln tf) * idf``. Out-of-vocabulary terms get the highest idf."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        bags = [
            (name, Counter(re.findall(_TERM, text.lower()))) for name, text in templates
        ]
        if not 0 < sum(len(bag) for _, bag in bags) <= MAX_INDEX_ENTRIES:
            raise ValueError(
                f"the templates need 1 to {MAX_INDEX_ENTRIES} terms in all"
            )
        doc_frequencies = Counter(term for _, bag in bags for term in bag)
        self.unknown_idf = math.log(1 + len(bags)) + 1
        self.idf = {
            term: self.unknown_idf - math.log(1 + count)
            for term, count in doc_frequencies.items()
        }
        self.vectors = [(name, self._unit_vector(bag)) for name, bag in bags if bag]
        self.most_terms = max(bag.total() for _, bag in bags)

    def unknown(self, terms: Column) -> Column:
        return F.filter(terms, lambda term: ~term.isin(sorted(self.idf)))

    def has_key_term(self, terms: Column, threshold: float) -> Column:
        """Check ``terms`` for a key term (prefix filtering). False only if no part of ``terms`` can match.

        Each template's non-key terms either have a norm below ``threshold`` or make up at most half of its terms.
        """
        key_terms = set()
        for _, vector in self.vectors:
            remaining_sq_norm = 1.0
            rare_first = sorted(
                vector, key=lambda term: (term in _STOP_WORDS, -len(term), term)
            )
            for term in rare_first[: math.ceil(len(vector) / 2)]:
                if remaining_sq_norm >= threshold**2 - 1e-9:
                    key_terms.add(term)
                    remaining_sq_norm -= vector[term] ** 2
        return exists(terms, lambda term: term.isin(sorted(key_terms)))

    def may_match(self, terms: Column, threshold: float) -> Column:
        """Apply two cheap prefilters that never reject a passage whose cosine similarity reaches ``threshold``.

        The passage must contain a key term, and its in-vocabulary terms must account for at least ``threshold`` of
        its norm. Their upper bound assumes that all have the highest idf and, since ``(1 + ln tf)^2`` is concave,
        are equally frequent.
        """
        idf_ratio = max(self.idf.values()) / self.unknown_idf

        def has_enough_known_weight(unknown: Column) -> Column:
            n_known = size(terms) - size(unknown)
            n_distinct = size(array_except(terms, unknown))
            max_sq_norm = let(
                n_distinct,
                lambda n: n * ((1 + log(try_divide(n_known, n))) * idf_ratio) ** 2,
            )
            min_share = threshold**2 - 1e-9
            return max_sq_norm * (1 - min_share) >= min_share * size(
                array_distinct(unknown)
            )

        return self.has_key_term(terms, threshold) & let(
            self.unknown(terms), has_enough_known_weight
        )

    def postings(self, spark: SparkSession) -> DataFrame:
        """Return the inverted index: one row per ``term``, with its ``idf`` and the ``templates`` containing it."""
        entries = {term: [] for term in self.idf}
        for template_id, (name, vector) in enumerate(self.vectors):
            for term, weight in vector.items():
                entries[term].append(
                    {
                        "number": template_id,
                        "license": name,
                        "terms": len(vector),
                        "weight": weight,
                    }
                )
        rows = [
            {"term": term, "idf": self.idf[term], "templates": entries[term]}
            for term in entries
        ]
        template_type = "struct<number int, license string, terms int, weight double>"
        schema = (
            f"array<struct<term string, idf double, templates array<{template_type}>>>"
        )
        return spark.range(1, numPartitions=1).select(
            inline(from_json(lit(json.dumps(rows)), schema))
        )

    def _unit_vector(self, bag: Counter) -> dict[str, float]:
        weights = {
            term: (1 + math.log(count)) * self.idf[term] for term, count in bag.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def match_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``path``, ``license`` and ``similarity`` for each file with a passage that reaches ``threshold``.

    ``files`` has columns ``path`` and ``text``. Each passage is assigned its most similar template, but must contain
    over half of that template's terms, so that a single rare word does not count as a licence notice. A file's
    passages are ranked by cosine similarity times the template's term count, so a full licence outranks the
    "All rights reserved" above it. Ties are broken by licence name, ascending.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    index = TemplateIndex(templates)
    texts = files.select("path", lower("text").alias("text"))
    texts = texts.where(index.has_key_term(find_matches("text", _TERM), threshold))
    passages = texts.select(
        "path", explode(_extract_passages(col("text"))).alias("passage")
    )
    passages = with_column_evaluated_once(
        passages, "terms", find_matches("passage", _TERM)
    ).drop("passage")
    candidates = passages.union(_candidate_term_runs(texts, index, threshold)).where(
        index.may_match(col("terms"), threshold)
    )

    # Notices repeat across files, so each distinct passage is scored once.
    candidates = materialize(
        candidates.select("path", "terms", xxhash64("terms").alias("passage")),
        "passages",
    )
    scored = _closest_templates(
        candidates.select("passage", "terms").distinct(), index, threshold
    )
    matched = attach(
        candidates,
        col("passage"),
        materialize(scored, "notices"),
        spread_by=col("path"),
    )
    best = F.min(
        struct(
            (-col("similarity") * col("template_terms")).alias("rank"),
            "license",
            "similarity",
        )
    )
    best_matches = (
        matched.where(col("license").isNotNull())
        .groupBy("path")
        .agg(best.alias("best"))
    )
    return best_matches.select("path", "best.license", "best.similarity")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``license``, ``similarity``, ``license_path`` (the declaring file) and ``inherited`` to ``(path, text)``.

    Paths are slash-separated. A licence file that matches no template yields ``NOASSERTION`` and overrides licences
    in ancestor directories. If a directory has several, the highest similarity is used, with ties broken by path.

    All rows are preserved, with nulls where no licence applies. A null text matches nothing. Rows with the same
    path are treated as parts of one file, as are rows with a null path, which never inherit a licence.
    """
    matches = materialize(
        match_licenses(files.select("path", "text"), templates, threshold),
        "own_licenses",
    )
    license_files = (
        files.select("path")
        .where(col("path").rlike(_LICENSE_FILE))
        .distinct()
        .join(matches, "path", "left")
    )
    sort_key = struct(coalesce(-col("similarity"), lit(0.0)), "path")
    declared = license_files.groupBy(_directory(col("path")).alias("directory"))
    declared = materialize(
        declared.agg(min_by(_license_match_struct(), sort_key).alias("above")),
        "licensed_directories",
    )

    directories = files.select(_directory(col("path")).alias("directory")).distinct()
    ancestors = directories.select(
        "directory", posexplode(_ancestors(col("directory"))).alias("depth", "ancestor")
    )
    ancestors = attach(
        ancestors, col("ancestor"), declared, spread_by=col("directory")
    ).where("above IS NOT NULL")
    nearest = materialize(
        ancestors.groupBy("directory").agg(max_by("above", "depth").alias("above")),
        "inheritance",
    )

    rows = files.select("path", struct("*").alias("row"))
    rows = attach(
        rows,
        col("path"),
        matches.select("path", _license_match_struct().alias("own")),
        spread_by=spark_partition_id(),
    )
    rows = attach(rows, _directory(col("path")), nearest, spread_by=col("path"))
    resolved = coalesce("own", "above")
    row = col("row")
    unmatched = struct(lit(UNRECOGNISED), lit(None).cast("double"), "path").cast(
        rows.schema["own"].dataType
    )
    resolved = when(
        col("own").isNull() & col("path").rlike(_LICENSE_FILE), unmatched
    ).otherwise(resolved)
    for name in ("license", "similarity", "license_path"):
        row = row.withField(name, resolved[name])
    row = row.withField("inherited", resolved["license_path"] != col("path"))
    return rows.select(row.alias("row")).select("row.*")


def _extract_passages(text: Column) -> Column:
    splits = (
        split(text, delimiter)
        for delimiter in ("\n", _SENTENCE_END, _PARAGRAPH_END, _COMMENT_DELIMITER)
    )
    return array_distinct(
        concat(*splits, find_matches(text, _COMMENT_BLOCK), array(text))
    )


def _candidate_term_runs(
    texts: DataFrame, index: TemplateIndex, threshold: float
) -> DataFrame:
    """Return ``path`` and ``terms`` for each run from a licence-like block's start to its own or a later block's end.

    Runs are capped at the length where even the longest template would cover less than ``threshold ** 2`` of the
    run. Texts are processed in overlapping windows to keep the cost linear in their length.
    """
    max_run_length = math.ceil(index.most_terms / threshold**2)

    def sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words), lit(1)), lit(max_run_length))
        return transform(
            starts, lambda start: F.slice(words, start, 2 * max_run_length)
        )

    def true_positions(flags: Column) -> Column:
        return array_compact(transform(flags, lambda flag, i: when(flag, i + 1)))

    words = col("words")
    windows = texts.select(
        "path",
        explode(let(_with_block_boundaries(col("text"), index), sliding_windows)).alias(
            "words"
        ),
    )
    windows = windows.where(index.has_key_term(words["term"], threshold))
    max_runs = windows.withColumn(
        "first", explode(true_positions(F.slice(words["opens"], 1, max_run_length)))
    )
    max_runs = max_runs.select(
        "path",
        *(
            F.slice(words[name], "first", max_run_length).alias(name)
            for name in ("term", "closes")
        ),
    )
    runs = max_runs.select(
        "path", "term", explode(true_positions(col("closes"))).alias("length")
    )
    return with_column_evaluated_once(
        runs, "terms", F.slice("term", 1, "length")
    ).select("path", "terms")


def _with_block_boundaries(text: Column, index: TemplateIndex) -> Column:
    """Return each ``term`` in a text, flagged with whether it ``opens`` or ``closes`` a licence-like block.

    A line or sentence is licence-like if at least half of its terms are in the template vocabulary. A block of such
    lines ends at a blank line, at a comment delimiter, or where code or other prose follows directly.
    """

    def classify_line(terms: Column) -> Column:
        is_license_like = (size(terms) > 0) & (
            2 * size(index.unknown(terms)) <= size(terms)
        )
        return struct(terms.alias("terms"), is_license_like.alias("is_wording"))

    def mark_boundaries(lines: Column) -> Column:
        def mark_line(line: Column, line_index: Column) -> Column:
            def is_boundary(offset: int) -> Column:
                return line["is_wording"] & ~get(lines, line_index + offset)[
                    "is_wording"
                ].eqNullSafe(True)

            def mark_term(term: Column, i: Column) -> Column:
                opens = (i == 0) & is_boundary(-1)
                closes = (i == size(line["terms"]) - 1) & is_boundary(1)
                return struct(
                    term.alias("term"), opens.alias("opens"), closes.alias("closes")
                )

            return transform(line["terms"], mark_term)

        return flatten(transform(lines, mark_line))

    sentences = split(regexp_replace(text, _COMMENT_DELIMITER, "\n\n"), _SENTENCE_END)
    return let(
        transform(
            transform(sentences, lambda s: find_matches(s, _TERM)), classify_line
        ),
        mark_boundaries,
    )


def _closest_templates(
    passages: DataFrame, index: TemplateIndex, threshold: float
) -> DataFrame:
    term_counts = passages.repartition("passage").select(
        "passage", explode("terms").alias("term")
    )
    term_counts = term_counts.groupBy("passage", "term").count()
    weighted = term_counts.join(
        broadcast(index.postings(passages.sparkSession)), "term", "left"
    ).select(
        "passage",
        "templates",
        ((1 + log("count")) * coalesce("idf", lit(index.unknown_idf))).alias("own"),
    )
    norms = weighted.groupBy("passage").agg(
        sqrt(F.sum(col("own") ** 2)).alias("length")
    )
    products = weighted.select("passage", "own", inline("templates")).groupBy(
        "passage", "number", "license", "terms"
    )
    products = products.agg(
        F.sum(col("own") * col("weight")).alias("product"), F.count("*").alias("shared")
    )
    products = products.where("2 * shared > terms").join(norms, "passage")
    matches = products.withColumn(
        "similarity", F.round(col("product") / col("length"), 9)
    )
    matches = matches.where(col("similarity") >= threshold)
    closest = F.min(struct(-col("similarity"), "license", "similarity", "terms"))
    best = matches.groupBy("passage").agg(closest.alias("best"))
    return best.select(
        "passage",
        "best.license",
        "best.similarity",
        col("best.terms").alias("template_terms"),
    )


def _license_match_struct() -> Column:
    name = coalesce("license", lit(UNRECOGNISED))
    return struct(
        name.alias("license"), "similarity", col("path").alias("license_path")
    )


def _directory(path: Column) -> Column:
    """Return the path up to and including its last slash, or an empty string for a top-level file."""
    return left(path, char_length(path) - char_length(substring_index(path, "/", -1)))


def _ancestors(directory: Column) -> Column:
    """Return every directory from the root down to ``directory``, inclusive."""
    depths = sequence(lit(0), regexp_count(directory, lit("/")))
    return transform(
        depths,
        lambda depth: when(depth == 0, "").otherwise(
            concat(
                call_function("substring_index", directory, lit("/"), depth), lit("/")
            )
        ),
    )
