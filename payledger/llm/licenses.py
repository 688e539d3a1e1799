"""License mentions in documents, by ordered signature rules in DataFrame expressions.

Texts are compared as lower-case words joined by single spaces, so punctuation and line breaks inside a
notice do not matter. Each rule is a regular expression with a keyword, a word that all its matches contain.
A document is only looked at by rules whose keyword it contains. Of overlapping finds, one that lies
inside another is dropped; of finds at the same place the rule with the better rank stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.llm.license_texts import BODIES, SHORT_FORMS

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that count by themselves, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Keyword, label, name as words, versions. An empty version stands for a license that has none.
FAMILIES = [
    ("academic", "afl", "academic free license", "1.1 1.2 2.0 2.1 3.0"),
    ("affero", "agpl", "(?:gnu )?affero general public license", "1.0 3.0"),
    ("apache", "apache", "apache (?:software )?license", "1.0 1.1 2.0"),
    ("apple", "apsl", "apple public source license", "1.0 1.1 1.2 2.0"),
    ("artistic", "artistic", "artistic license", "1.0 2.0"),
    ("boost", "bsl", "boost software license", "1.0"),
    ("bsd", "bsd-2-clause", "(?:2|two) clause bsd(?: license)?|bsd 2 clause(?: license)?|simplified bsd license", ""),
    ("bsd", "bsd-3-clause", "(?:3|three) clause bsd(?: license)?|bsd 3 clause(?: license)?|(?:new|revised) bsd license", ""),
    ("bsd", "bsd-4-clause", "(?:4|four) clause bsd(?: license)?|bsd 4 clause(?: license)?|original bsd license", ""),
    ("bsd", "0bsd", "(?:0|zero) clause bsd(?: license)?|bsd zero clause(?: license)?", ""),
    ("cecill", "cecill", "cecill(?: free software)?(?: license)?", "1.0 1.1 2.0 2.1"),
    ("cc", "cc-by-nc", "cc by nc", "1.0 2.0 2.5 3.0 4.0"),
    ("cc", "cc-by-nc-nd", "cc by (?:nc nd|nd nc)", "1.0 2.0 2.5 3.0 4.0"),
    ("cc", "cc-by-nc-sa", "cc by nc sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc", "cc-by-nd", "cc by nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cc", "cc-by-sa", "cc by sa", "1.0 2.0 2.5 3.0 4.0"),
    ("commons", "cc-by", "creative commons attribution", "1.0 2.0 2.5 3.0 4.0"),
    ("commons", "cc-by-nc", "creative commons attribution non ?commercial", "1.0 2.0 2.5 3.0 4.0"),
    ("commons", "cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?", "1.0 2.0 2.5 3.0 4.0"),
    ("commons", "cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike", "1.0 2.0 2.5 3.0 4.0"),
    ("commons", "cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s(?: works)?", "1.0 2.0 2.5 3.0 4.0"),
    ("commons", "cc-by-sa", "creative commons attribution share ?alike", "1.0 2.0 2.5 3.0 4.0"),
    ("cc0", "cc0", "cc0", "1.0"),
    ("commons", "cc0", "creative commons zero", "1.0"),
    ("creativecommons", "cc-by", "creativecommons org licenses by", "1.0 2.0 2.5 3.0 4.0"),
    ("creativecommons", "cc-by-nc", "creativecommons org licenses by nc", "1.0 2.0 2.5 3.0 4.0"),
    ("creativecommons", "cc-by-nc-nd", "creativecommons org licenses by (?:nc nd|nd nc)", "1.0 2.0 2.5 3.0 4.0"),
    ("creativecommons", "cc-by-nc-sa", "creativecommons org licenses by nc sa", "1.0 2.0 2.5 3.0 4.0"),
    ("creativecommons", "cc-by-nd", "creativecommons org licenses by nd", "1.0 2.0 2.5 3.0 4.0"),
    ("creativecommons", "cc-by-sa", "creativecommons org licenses by sa", "1.0 2.0 2.5 3.0 4.0"),
    ("common", "cpl", "common public license", "1.0"),
    ("development", "cddl", "common development and distribution license", "1.0 1.1"),
    ("eclipse", "epl", "eclipse public license", "1.0 2.0"),
    ("european", "eupl", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("documentation", "gfdl", "(?:gnu )?free documentation license", "1.1 1.2 1.3"),
    ("general", "gpl", "(?:gnu )?general public license", "1.0 2.0 3.0"),
    ("gpl", "gpl", "(?:gnu )?gpl", "1.0 2.0 3.0"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", "2.0 2.1 3.0"),
    ("agpl", "agpl", "(?:gnu )?agpl", "1.0 3.0"),
    ("isc", "isc", "isc license", ""),
    ("lesser", "lgpl", "(?:gnu )?lesser general public license", "2.1 3.0"),
    ("library", "lgpl", "(?:gnu )?library general public license", "2.0"),
    ("microsoft", "ms-pl", "microsoft public license", ""),
    ("microsoft", "ms-rl", "microsoft reciprocal license", ""),
    ("mit", "mit", "(?:the )?mit license", ""),
    ("mozilla", "mpl", "mozilla public license", "1.0 1.1 2.0"),
    ("open", "ofl", "(?:sil )?open font license", "1.0 1.1"),
    ("open", "osl", "open software license", "1.0 1.1 2.0 2.1 3.0"),
    ("python", "psf", "python software foundation license", "2.0"),
    ("domain", "public-domain", "(?:released?|placed?|dedicated?|put|is|are)(?: it| (?:this|the|my) (?:code|file|program|software|text|work))? (?:to|in|into) the public domain", ""),
    ("unlicense", "unlicense", "(?:the )?unlicense", ""),
    ("wtfpl", "wtfpl", "wtfpl", "1.0 2.0"),
    ("zlib", "zlib", "zlib license", ""),
]

#: How sure a find is, by the kind of its rule, in order of rank.
CERTAINTY = {"identifier": 1.0, "version": 0.95, "body": 0.9, "short": 0.8, "name": 0.7, "phrase": 0.6}


def rules() -> list[tuple[int, str, str, str, float]]:
    """Rank, label, keyword, pattern and certainty of every rule.

    Each license of ``FAMILIES`` has a rule for its SPDX identifier and one for its name, with the version
    where there is one; a versioned family has one more rule for its bare name. ``BODIES`` and
    ``SHORT_FORMS`` hold one rule a line.
    """
    out = [(kind, label, keyword, f"(?:{pattern})") for kind, lines in (("body", BODIES), ("short", SHORT_FORMS)) for keyword, label, pattern in lines]
    for keyword, label, name, versions in FAMILIES:
        for version in versions.split() or [""]:
            full = f"{label}-{version}" if version else label
            short = full.replace("-", " ").replace(".", " ")
            major, _, minor = version.partition(".")
            number = f" (?:version |v |v)?{major}(?: {minor})?" if minor == "0" else f" (?:version |v |v)?{major} {minor}"
            out.append(("identifier", full, "spdx", f"spdx license identifier {short}(?: only| or later)?"))
            if version:
                out.append(("version", full, keyword, f"(?:{name})(?: license)?(?: international| unported)?{number}(?: or later)?"))
        out.append(("name" if versions else "version", label, keyword, f"(?:{name})"))
    rank, out = list(CERTAINTY), list(dict.fromkeys(out))
    out.sort(key=lambda r: rank.index(r[0]))
    return [(i, label, keyword, f"(?<= ){pattern}(?= )", CERTAINTY[kind]) for i, (kind, label, keyword, pattern) in enumerate(out)]


#: Quotes around or inside license names; they belong to words otherwise.
QUOTES = "“”„‘’"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), SEPARATORS), "")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def find_licenses(documents: DataFrame) -> DataFrame:
    """One row per license find: ``doc_id``, ``body`` (hash of the text), ``label``, ``certainty`` and word range."""
    table = documents.sparkSession.createDataFrame(rules(), "rank int, label string, keyword string, pattern string, certainty double")
    known = sorted({keyword for _, _, keyword, _, _ in rules()})
    keywords = F.array(*map(F.lit, known))
    texts = (
        documents.select("doc_id", "text", F.translate("text", QUOTES, "").alias("bare"))
        .where(F.lower("bare").rlike(f"(?<![a-z0-9])(?:{'|'.join(known)})(?![a-z0-9])"))
        .select("doc_id", F.xxhash64("text").alias("body"), _words(F.col("bare")).alias("words"))
        .select("doc_id", "body", F.explode(F.array_intersect("words", keywords)).alias("keyword"), F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("flat"))
    )
    pieces, matches = F.split("flat", F.col("pattern"), -1), F.regexp_extract_all("flat", F.col("pattern"), F.lit(0))
    found = (
        texts.join(F.broadcast(table), "keyword")  # the rules are a constant of this module
        .where("flat rlike pattern")
        .select("doc_id", "body", "rank", "label", "certainty", F.posexplode(F.arrays_zip(pieces.alias("before"), matches.alias("match"))).alias("nth", "part"))
        .where("part.match is not null")
    )
    # Words before a find are the spaces in all text before it, less the one that opens the text.
    within = Window.partitionBy("doc_id", "body", "rank").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    size = _spaces(F.col("part.match")) + 1
    ahead = F.sum(_spaces(F.col("part.before")) + size - 1).over(within)
    spans = found.select("doc_id", "body", "rank", "label", "certainty", (ahead - size).alias("first"), ahead.alias("end")).distinct()
    earlier = Window.partitionBy("doc_id", "body").orderBy("first", F.desc("end"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("reach", F.max("end").over(earlier)).where("reach is null or reach < end").drop("reach", "rank")


def scan(documents: DataFrame) -> DataFrame:
    """Per document: its words, the places of ``PHRASES``, all license labels, and a score from 0 to 1.

    The score is the certainty of the surest find. A null text has no words. Rows equal in doc_id and
    text get the same result.
    """
    words = documents.select("doc_id", F.xxhash64("text").alias("body"), F.coalesce(_words(F.col("text")), F.array().cast("array<string>")).alias("words"))
    label = F.lit(None).cast("string")

    def phrase_at(word: Column, at: Column) -> Column:
        found = label
        for phrase, name in PHRASES.items():
            first, *rest = phrase.split()
            here = word == first
            for i, w in enumerate(rest, 1):
                here &= F.get("words", at + i) == w
            found = F.when(here, F.lit(name)).otherwise(found)
        return F.when(found.isNotNull(), F.struct(at.alias("at"), found.alias("label")))

    places = F.when(F.array_contains("words", "license"), F.filter(F.transform("words", phrase_at), lambda p: p.isNotNull()))
    base = words.select("doc_id", "body", F.size("words").cast("bigint").alias("n_words"), places.alias("places"))
    more = find_licenses(documents).groupBy("doc_id", "body").agg(F.collect_set("label").alias("more"), F.max("certainty").alias("sure"))
    more = more.select(F.col("doc_id").alias("_id"), F.col("body").alias("_body"), "more", "sure")
    own = F.coalesce(F.array_sort(F.array_distinct("places.label")), F.array().cast("array<string>"))
    every = F.array_sort(F.array_union(own, F.coalesce("more", F.array().cast("array<string>"))))
    floor = F.when(F.size(own) > 0, CERTAINTY["phrase"]).otherwise(0.0)
    return base.join(more, base.doc_id.eqNullSafe(more["_id"]) & (base.body == more["_body"]), "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min("places.at").cast("bigint").alias("first_word"),
        F.array_max("places.at").cast("bigint").alias("last_word"),
        F.array_join(own, ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.greatest(floor, F.coalesce("sure", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License mentions in every document."""
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
