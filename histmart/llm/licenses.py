"""Licence detection for a file tree, using only built-in Spark functions.

Licence files and their titles, along with the comments, paragraphs and lines of all files, are
matched against templates by TF-IDF cosine similarity. Vectors are stored as sparse (term, weight)
rows, and dot products are computed by joining on the term. A file that declares no licence inherits
one from the licence file in its nearest ancestor directory, found by joining on path prefixes.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histmart.llm.columns import (
    let,
    quoted_col,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from histmart.llm.license_templates import PROPRIETARY, TEMPLATES
from histmart.operators.joins import join_lookup
from histmart.sources.staging import Staging

_LICENSE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[-_][\w-]+(?:\.\d)?)?(?:\.(?:txt|md|rst|lesser))?$"
# Long licences give their name and version in the first two lines, and mention other licences later.
_TITLE = r"\A\ufeff?+(?:\s*+[^\n]*+){2}"
# Match the header comments of a source file, in the syntax of common languages.
_PROLOGUE = r"\ufeff?+(?:\s*+(?i:#![^\n]*+|<\?php\b|<\?xml[^>]*+>|<!doctype[^>]*+>))*+"
_COMMENT = r'/\*.*?\*/|<!--.*?-->|""".*?"""|(?:#|//|--|;)[^\n]*+'
_HEADER = rf"(?s)\A{_PROLOGUE}((?:\s*+(?:{_COMMENT}))++)"
# Search each syntax separately, so an unmatched "/*" in a script cannot hide a "#" comment.
_COMMENT_BLOCKS = (
    r"(?s)/\*.*?(?:\*/|\z)",
    r"(?s)<!--.*?(?:-->|\z)",
    r'(?s)""".*?(?:"""|\z)',
    r"(?m)(?:^[ \t]*+(?:#|//|--|;)[^\n]*+\n?)++",
)
# Paragraphs end at lines with no words: blank lines, horizontal rules and bare comment markers.
_PARAGRAPH_BREAK = r"\n(?:[^\p{L}\d\n]*+\n)++"
# Distinguishes an abbreviation, such as "MIT" or "cc-by", from a word such as the German "mit".
_ABBREVIATED = r"\p{Lu}{2}|\p{L}-\p{L}"
_TERM = r"\p{L}+|\d+(?:\.[1-9])?"
_MONTH = "january|february|march|april|may|june|july|august|september|october|november|december"
_DATE = rf"\b(?:(?:(?<=, )\d\d? )?(?:{_MONTH}) )?(?:19|20)\d\d\b"
_SCORE_DIGITS = 6


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.6,
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Add ``license``, cosine ``score``, ``inherited`` and ``license_path`` columns for each file.

    Matches are ranked by scope: a whole licence file, then its title, then a header, then any
    comment, paragraph or line of the body. "All rights reserved" is used only if nothing else
    matches. Ties are broken by highest score, then by licence name and path in ascending order.

    Terms are case-insensitive, but ordinary words do not match abbreviations: in the body of a
    file, "Mit." does not match the MIT licence, while "MIT" and "license: mit" do.

    A file with no direct or inherited match gets nulls and ``inherited`` false. Null text is
    treated as empty, and a file with a null path neither inherits nor propagates a licence. The
    templates, whose term weights are broadcast, also supply the inverse document frequencies, so a
    file's score does not depend on the other files.
    """
    texts = [
        (name, variant) for name, variants in templates.items() for variant in variants
    ]
    if not texts:
        raise ValueError("there is no template")
    path_col = quoted_col(path)
    text_col = text_or_empty(text)
    is_license_file = F.coalesce(path_col.rlike(_LICENSE_FILE), F.lit(False))
    working_df = stash_columns(
        files,
        path=path_col,
        folder=_folder(path_col),
        is_license_file=is_license_file,
        text=text_col,
        content=F.concat(F.md5(text_col), is_license_file.cast("string")),
    )
    spark = files.sparkSession
    staging = Staging(spark)
    result_staging = Staging.current(spark)
    try:
        template_index = staging.write(_build_template_index(spark, texts))
        # Out-of-vocabulary terms get the IDF of a term that appears in exactly one template.
        oov_idf = _idf(F.lit(1), len(texts))
        passages = staging.write(
            _extract_passages(
                working_df, _within_reach(template_index, oov_idf, threshold)
            )
        )
        matches = staging.write(
            _match_templates(passages, template_index, oov_idf, threshold)
        )
        matched = join_lookup(
            passages.drop("passage"), matches, ["passage_id"], "inner"
        )
        valid_matches = matched.filter(
            ~(F.col("plain_words") & F.col("only_abbreviations"))
        )
        direct = result_staging.write(
            valid_matches.groupBy("content").agg(_best_match().alias("own"))
        )
        by_folder = valid_matches.filter("is_license_file").groupBy("folder")
        folder_licenses = by_folder.agg(_best_match().alias("above"))
        inherited = result_staging.write(
            _inherit_folder_licenses(
                working_df.select("folder").distinct(), folder_licenses
            )
        )
    finally:
        staging.discard_all()

    joined = join_lookup(
        join_lookup(working_df, direct, ["content"]),
        inherited,
        ["folder"],
        keys_like=working_df,
    )
    resolved = F.coalesce("own", "above")
    has_direct_match = F.col("own").isNotNull()
    output_cols = {
        "license": resolved["license"],
        "score": resolved["score"],
        "inherited": ~has_direct_match & F.col("above").isNotNull(),
        "license_path": F.when(has_direct_match, F.col("path")).otherwise(
            F.col("above.path")
        ),
    }
    return restore_columns(files, joined.withColumns(output_cols), list(output_cols))


def _folder(path: Column) -> Column:
    """Return a file's directory as ``/a/b``, or an empty string for the root."""
    normalized = F.regexp_replace(F.concat(F.lit("/"), path), r"/(?:\.?/)++", "/")
    return F.regexp_replace(normalized, "/[^/]*+$", "")


def _extract_passages(
    files: DataFrame, is_candidate: Callable[[Column], Column]
) -> DataFrame:
    """Extract candidate licence passages from each file. A lower ``scope`` is a broader passage."""
    full_text = F.when(F.col("is_license_file"), F.col("text"))
    title = F.regexp_extract(full_text, _TITLE, 0)
    header = F.regexp_extract("text", _HEADER, 1)
    parts = F.concat(
        F.array(full_text, title, header),
        _extract_body_passages(F.col("text"), is_candidate),
    )
    exploded = files.select("*", F.posexplode(parts).alias("place", "passage"))
    return exploded.filter(is_candidate(F.col("passage"))).select(
        *("content", "path", "folder", "is_license_file", "passage"),
        F.least("place", F.lit(3)).alias("scope"),
        ((F.col("place") >= 3) & ~F.col("passage").rlike(_ABBREVIATED)).alias(
            "plain_words"
        ),
        F.md5("passage").alias("passage_id"),
    )


def _extract_body_passages(
    text: Column, is_candidate: Callable[[Column], Column]
) -> Column:
    """Extract the lines, comment blocks and candidate paragraphs of a text.

    Consecutive candidate paragraphs are also concatenated to reassemble multi-paragraph notices,
    in which a single clause may identify the licence.
    """

    def append_runs(paragraphs: Column) -> Column:
        return F.concat(paragraphs, F.split(F.array_join(paragraphs, "\n"), r"\n\n+"))

    paragraphs = F.transform(
        F.split(text, _PARAGRAPH_BREAK),
        lambda p: F.when(is_candidate(p), p).otherwise(""),
    )
    comments = (
        F.regexp_extract_all(text, F.lit(pattern), 0) for pattern in _COMMENT_BLOCKS
    )
    return F.array_distinct(
        F.concat(F.split(text, "\n"), *comments, let(paragraphs, append_runs))
    )


def _within_reach(
    template_index: DataFrame, oov_idf: Column, threshold: float
) -> Callable[[Column], Column]:
    """Build a shuffle-free prefilter that accepts every passage scoring at least ``threshold``.

    Only template terms contribute to the cosine similarity. By the Cauchy-Schwarz inequality, it
    is at most the norm of the passage vector restricted to those terms, divided by its full norm.
    Counting each out-of-vocabulary term once can only raise this upper bound.
    """
    weights = dict(template_index.select("term", "idf").collect())
    # Spark map lookups are linear scans, so put the most common terms first.
    vocabulary = sorted(weights, key=weights.get)
    idf = F.from_json(
        F.lit(json.dumps({t: weights[t] for t in vocabulary})), "map<string,double>"
    )
    threshold_sq = max(0.0, threshold - 10**-_SCORE_DIGITS) ** 2

    def may_meet_threshold(terms: Column, vocab_terms: Column) -> Column:
        def add_squared_weight(acc: Column, term: Column) -> Column:
            count = F.size(vocab_terms) - F.size(F.array_remove(vocab_terms, term))
            return acc + (_tf(count) * idf[term]) ** 2

        vocab_norm_sq = F.aggregate(
            F.array_distinct(vocab_terms), F.lit(0.0), add_squared_weight
        )
        oov_norm_sq = F.size(F.array_except(terms, vocab_terms)) * oov_idf**2
        return (F.size(vocab_terms) > 0) & (
            vocab_norm_sq * (1 - threshold_sq) >= oov_norm_sq * threshold_sq
        )

    def check_terms(terms: Column) -> Column:
        return let(
            F.filter(terms, lambda t: t.isin(vocabulary)),
            lambda v: may_meet_threshold(terms, v),
        )

    return lambda passage: let(_tokenize(passage), check_terms)


def _tokenize(passage: Column) -> Column:
    """Split a passage into lowercase words and version numbers."""
    normalized = F.replace(F.lower(passage), F.lit("licence"), F.lit("license"))
    # Strip dates, which vary between notices, and normalize version 2.0 to 2.
    stripped = F.regexp_replace(normalized, rf"{_DATE}|(?<=\d)\.0\b", "")
    cleaned = F.when(passage.rlike(r"\d"), stripped).otherwise(normalized)
    return F.regexp_extract_all(cleaned, F.lit(_TERM), 0)


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled term frequency ``tf`` of each term in each passage."""
    terms = F.explode(_tokenize(F.col("passage"))).alias("term")
    grouped = passages.select(*keys, terms).groupBy(*keys, "term")
    return grouped.agg(_tf(F.count("*")).alias("tf"))


def _build_template_index(
    spark: SparkSession, texts: list[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each term's ``idf`` and ``postings`` (L2-normalized weights)."""
    exploded = F.posexplode(F.lit([list(pair) for pair in texts])).alias(
        "template", "pair"
    )
    templates = spark.range(1, numPartitions=1).select(exploded)
    templates = templates.selectExpr(
        "template", "pair[0] AS license", "pair[1] AS passage"
    )
    terms = _term_frequencies(templates, "template", "license")
    terms = terms.withColumn(
        "idf", _idf(F.count("*").over(Window.partitionBy("term")), len(texts))
    )
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    is_abbreviation = F.array_contains(F.split("license", r"\P{L}+"), F.upper("term"))
    posting = F.struct(
        "template", "license", "weight", is_abbreviation.alias("is_abbreviation")
    )
    postings = F.collect_list(posting).alias("postings")
    return (
        terms.withColumn("weight", weight / norm).groupBy("term", "idf").agg(postings)
    )


def _tf(count: Column) -> Column:
    return 1 + F.log(count)


def _idf(doc_frequency: Column, templates: int) -> Column:
    return 1 + F.log((1 + templates) / (1 + doc_frequency))


def _match_templates(
    passages: DataFrame, template_index: DataFrame, oov_idf: Column, threshold: float
) -> DataFrame:
    """Return the best ``license`` and ``score`` for each distinct passage meeting ``threshold``.

    ``only_abbreviations`` is true if it shares only abbreviations with every matching template.
    """
    deduped = passages.select("passage_id", "passage").distinct()
    terms = _term_frequencies(deduped, "passage_id").join(
        F.broadcast(template_index), "term", "left"
    )
    terms = terms.withColumn("value", F.col("tf") * F.coalesce("idf", oov_idf))
    norm = F.sqrt(F.sum(F.col("value") ** 2).over(Window.partitionBy("passage_id")))
    normalized = terms.select(
        "passage_id", "postings", (F.col("value") / norm).alias("value")
    )

    products = normalized.select("passage_id", "value", F.inline("postings"))
    cosine = F.round(F.sum(F.col("value") * F.col("weight")), _SCORE_DIGITS).alias(
        "score"
    )
    only_abbreviations = F.bool_and("is_abbreviation").alias("only_abbreviations")
    scores = products.groupBy("passage_id", "template", "license").agg(
        cosine, only_abbreviations
    )
    best = F.min(
        F.struct((-F.col("score")).alias("shortfall"), "license", "score")
    ).alias("best")
    matches = scores.filter(F.col("score") >= threshold).groupBy("passage_id")
    best_matches = matches.agg(
        best, F.bool_and("only_abbreviations").alias("only_abbreviations")
    )
    return best_matches.select(
        "passage_id", "best.license", "best.score", "only_abbreviations"
    )


def _best_match() -> Column:
    """Return an aggregate expression that selects the highest-priority match."""
    is_fallback = (F.col("license") == PROPRIETARY).alias("last_resort")
    negated_score = (-F.col("score")).alias("shortfall")
    return F.min(
        F.struct(is_fallback, "scope", negated_score, "license", "path", "score")
    )


def _inherit_folder_licenses(
    folders: DataFrame, folder_licenses: DataFrame
) -> DataFrame:
    """Resolve each folder's licence, falling back to its nearest licensed ancestor."""
    depths = F.sequence(F.lit(1), F.size(F.split("folder", "/")))
    levels = folders.filter("folder IS NOT NULL").select(
        "folder", F.explode(depths).alias("depth")
    )
    ancestors = levels.withColumn(
        "ancestor", F.expr("substring_index(folder, '/', depth)")
    )
    ancestor_licenses = folder_licenses.withColumnRenamed("folder", "ancestor")
    matched = join_lookup(ancestors, ancestor_licenses, ["ancestor"], "inner")
    return matched.groupBy("folder").agg(F.max_by("above", "depth").alias("above"))
