"""Sentence-based licence detection, implemented entirely with column expressions.

Following German, Manabe and Inoue (2010), each text is split into sentences, each sentence is normalised and labelled
with the known licence sentence it matches, and ordered rules map label sequences to licences. A licence is reported
only when it is granted, not merely mentioned. Rows are processed independently, without a shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardiline.llm.corpus import lower_ascii

UNKNOWN = "unknown"
GAP = "..."
# Ordered from least to most restrictive.
CATEGORIES = (
    "none",
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    UNKNOWN,
    "restricted",
    "reserved",
)


class LicenseRule(NamedTuple):
    """A licence and the sequence of sentence labels that identifies it. A label ending in `?` is optional.

    `GAP` is a wildcard that matches up to eight labels.
    """

    license: str
    category: str
    sentences: Sequence[str]


# Keyword prefilter: sentences without any of these stems are treated as unrelated to licensing.
_KEYWORD_PATTERNS = (
    *(
        "licen[cs]",
        "copyright",
        "reserved",
        "permission",
        "warrant",
        r"public\W+domain",
        "redistribut",
        "endorse",
    ),
    *(
        r"creative\W*commons",
        "gpl",
        r"cc\W+by",
        "cc0",
        r"under\W+(?:the\W+)?(?:mit|bsd|isc|apache|mpl|epl)\b",
    ),
)
# The keywords also occur in ordinary prose, so an unmatched normalised sentence is kept only if it has one of these terms.
_LEGAL_TERMS_PATTERN = (
    r"\b(?:licensed under|license (?:agreement|terms)|terms of (?:this )?license|copyright|[al]?gpl|gfdl|cc by|cc0"
    r"|(?:apache|artistic|bsd|isc|mit|open source|public|software) license|[em]pl \d)\b"
)
_SENTENCE_END_PATTERN = r"(?<=[.!?])(?<!\bv\.)(?<!\binc\.)[\"')]*\s+|\n[\s*#/;-]*\n|(?=spdx-licen[cs]e-identifier)"
# (pattern, replacement) pairs that canonicalise equivalent spellings, applied in order to lower-case sentences.
_NORMALISATION_RULES = (
    (r"licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"(?:[^a-z0-9.]|(?<!\d)\.|\.(?!\d))++", " "),
    (r"(?:\bversion |\bv ?|(?<=gpl)v)(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (r"(?<!not )\b(mit|isc|bsd|[al]?gpl) licensed\b", "licensed under $1"),
    (r"(?:gnu )?affero general public license", "agpl"),
    (r"(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"(?:gnu )?general public license", "gpl"),
    (r"(?:gnu )?free documentation license", "gfdl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"creative ?commons(?: org licenses)?", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r"\bcc zero\b", "cc0"),
    (
        r"as published by the free software foundation|at your option|\b(?:the|an?|any|gnu|either|its)\b",
        " ",
    ),
    (r" +", " "),
)
_GRANT_PATTERN = (
    r"(?:(?<!not |never |no longer |not be |n t )"
    r"\b(?:licensed|released|distributed|published|available|provided|shared|modify (?:it|this document))"
    r" under(?: terms(?: and conditions)? of)?|subject to(?: terms of)?|governed by|spdx license identifier|^license)"
    r"(?: [a-z0-9. ]{1,40}? (?:or|and)(?: under)?)?? "
)
# (SPDX identifier, category, regex for the normalised licence name).
_NAMED_LICENSES = (
    ("AGPL-3.0", "copyleft", r"agpl (?:license )?3"),
    ("GPL-3.0", "copyleft", r"gpl (?:license )?3"),
    ("GPL-2.0", "copyleft", r"gpl (?:license )?2"),
    ("GPL-1.0", "copyleft", r"gpl (?:license )?1"),
    ("GPL", "copyleft", r"gpl(?! (?:license )?[123]\b)"),
    ("GFDL", "copyleft", r"gfdl"),
    ("LGPL-3.0", "weak-copyleft", r"lgpl (?:license )?3"),
    ("LGPL-2.1", "weak-copyleft", r"lgpl (?:license )?2\.1"),
    ("LGPL-2.0", "weak-copyleft", r"lgpl (?:license )?2(?!\.1)"),
    ("LGPL", "weak-copyleft", r"lgpl(?! (?:license )?[23]\b)"),
    ("MPL-1.1", "weak-copyleft", r"mpl (?:license )?1\.1"),
    ("MPL-2.0", "weak-copyleft", r"mpl (?:license )?2"),
    ("EPL-2.0", "weak-copyleft", r"epl (?:license )?2"),
    ("Apache-2.0", "permissive", r"apache (?:software )?(?:license )?2"),
    ("BSD-3-Clause", "permissive", r"(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD", "permissive", r"bsd(?! [23] clause)"),
    ("Artistic", "weak-copyleft", r"artistic license"),
    ("MIT", "permissive", r"mit"),
    ("ISC", "permissive", r"isc"),
    ("CC-BY-NC-ND", "restricted", r"cc by nc nd"),
    ("CC-BY-NC-SA", "restricted", r"cc by nc sa"),
    ("CC-BY-NC", "restricted", r"cc by nc(?! nd\b| sa\b)"),
    ("CC-BY-ND", "restricted", r"cc by nd"),
    ("CC-BY-SA", "copyleft", r"cc by sa"),
    ("CC-BY", "permissive", r"cc by(?! nc\b| nd\b| sa\b)"),
    ("CC0-1.0", "public-domain", r"(?:cc )?cc0"),
    ("Unlicense", "public-domain", r"unlicense"),
)
# A full licence text is identified by its title, optionally dated, and a characteristic sentence shortly after it.
_EDITION_PATTERN = r"(?:(?: [\d.]+){0,2} [a-z]+ \d{4}\b|$)"
_OPENING_SENTENCES = {
    **dict.fromkeys(
        ["AGPL-3.0", "GPL-3.0", "GPL-2.0", "GPL-1.0", "GFDL"], "verbatim-copies"
    ),
    **dict.fromkeys(["LGPL-3.0", "LGPL-2.1", "LGPL-2.0"], "verbatim-copies"),
    **dict.fromkeys(["Apache-2.0", "MPL-2.0", "MPL-1.1"], "defines-license"),
    "Artistic": "artistic-control",
}
# Regex per sentence label: grants that name a licence, and distinctive phrases from the licence texts.
SENTENCE_PATTERNS = {
    **{
        f"grants-{name}": rf"{_GRANT_PATTERN}{pattern}\b"
        for name, _, pattern in _NAMED_LICENSES
    },
    **{
        f"heads-{name}": rf"^{pattern}{_EDITION_PATTERN}"
        for name, _, pattern in _NAMED_LICENSES
        if name in _OPENING_SENTENCES
    },
    "verbatim-copies": r"permitted to copy and distribute verbatim copies of this license document",
    "defines-license": r"\blicense (?:means this document|shall mean terms and conditions for use)",
    "artistic-control": r"maintains some semblance of artistic control",
    "portions-created": r"^portions created by .{0,80}are copyright",
    "free-of-charge": r"permission is hereby granted free of charge to person obtaining copy",
    "include-notice": r"copyright notice and this permission notice shall be included in all copies",
    "with-or-without-fee": r"distribute this software for purpose with or without fee is hereby granted",
    "redistribution-permitted": r"source and binary forms with or without modification are permitted",
    "source-keeps-notice": r"redistributions of source code must retain",
    "binary-keeps-notice": r"redistributions in binary form must reproduce",
    "no-endorsement": r"be used to endorse or promote products",
    "as-is": r"software is provided (?:by .{1,80} )?as is",
    "unencumbered": r"this is free and unencumbered software",
    "dedication": r"(?<!not )\b(?:released|dedicated|placed|work is) (?:in|to|into) public domain",
    "copyright": r"^copyright (?:c )?\d{4}|^copyright c ",
    "rights-reserved": r"(?<!not )\ball rights reserved",
}
_BSD_CLAUSES = (
    "rights-reserved?",
    "redistribution-permitted",
    "source-keeps-notice",
    "binary-keeps-notice",
)
# Order matters: a rule consumes the labels it matches, so longer sequences must precede their subsequences.
RULES = (
    LicenseRule("BSD-3-Clause", "permissive", [*_BSD_CLAUSES, "no-endorsement"]),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule(
        "MIT",
        "permissive",
        ["rights-reserved?", "free-of-charge", "include-notice", "as-is?"],
    ),
    LicenseRule("MIT-0", "permissive", ["rights-reserved?", "free-of-charge", "as-is"]),
    LicenseRule(
        "ISC", "permissive", ["rights-reserved?", "with-or-without-fee", "as-is?"]
    ),
    LicenseRule("Unlicense", "public-domain", ["unencumbered", "dedication"]),
    LicenseRule(
        "MPL-1.1",
        "weak-copyleft",
        ["grants-MPL-1.1", GAP, "portions-created", "rights-reserved"],
    ),
    *(
        LicenseRule(name, category, [f"heads-{name}", GAP, _OPENING_SENTENCES[name]])
        for name, category, _ in _NAMED_LICENSES
        if name in _OPENING_SENTENCES
    ),
    *(
        LicenseRule(name, category, [f"grants-{name}"])
        for name, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("Public-Domain", "public-domain", ["dedication"]),
    LicenseRule("All-Rights-Reserved", "reserved", ["rights-reserved"]),
)


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Scan the full `text` of each row and return `doc_id`, `licenses`, `category` and `sentence_ids`.

    `licenses` is deduplicated and sorted, and `category` is the most restrictive of their categories. `sentence_ids`
    lists the labels of the licensing sentences in order, with `unknown` for unrecognised ones. A text that has such
    sentences but matches no rule gets the category `unknown`. Null or empty text yields no licences and the category
    `none`. Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    keyword_pattern = "|".join(_KEYWORD_PATTERNS)
    # Most texts contain no keyword. A two-character lookahead before the alternation makes rejecting them much cheaper.
    first_chars, second_chars = (
        "".join(sorted({stem[i] for stem in _KEYWORD_PATTERNS})) for i in (0, 1)
    )
    prefilter_pattern = f"(?i)(?=[{first_chars}][{second_chars}])(?:{keyword_pattern})"
    candidates = F.filter(
        F.split(lower_ascii(F.col("text")), _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(keyword_pattern),
    )
    normalised = F.when(
        F.col("text").rlike(prefilter_pattern), F.transform(candidates, _normalise)
    ).otherwise(F.array())
    labels = F.flatten(
        F.transform(
            normalised, lambda sentence: _match_sentences(sentence, sentence_patterns)
        )
    )
    labelled_df = documents.select("doc_id", labels.alias("sentence_ids"))

    has_no_labels = F.size("sentence_ids") == 0
    matched_df = labelled_df.withColumn(
        "met", F.when(~has_no_labels, _match_rules(F.col("sentence_ids"), rules))
    )
    strictest_index = F.coalesce(
        F.array_max("met.demand"), F.lit(CATEGORIES.index(UNKNOWN))
    )
    return matched_df.select(
        "doc_id",
        F.coalesce(F.sort_array(F.array_distinct("met.license")), F.array()).alias(
            "licenses"
        ),
        F.lit(list(CATEGORIES))[
            F.when(has_no_labels, 0).otherwise(strictest_index)
        ].alias("category"),
        "sentence_ids",
    )


def _normalise(sentence: Column) -> Column:
    return F.trim(
        reduce(
            lambda text, rule: F.regexp_replace(text, *rule),
            _NORMALISATION_RULES,
            sentence,
        )
    )


def _match_sentences(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the labels of all matching patterns, ordered by position. A list of clauses can match several."""
    positions = [
        F.struct(
            F.regexp_instr(sentence, F.lit(pattern)).alias("at"),
            F.lit(label).alias("name"),
        )
        for label, pattern in patterns.items()
    ]
    matched_labels = F.sort_array(
        F.filter(F.array(*positions), lambda position: position["at"] > 0)
    )["name"]
    fallback = F.when(sentence.rlike(_LEGAL_TERMS_PATTERN), F.lit([UNKNOWN])).otherwise(
        F.array()
    )
    return F.transform(
        F.array(matched_labels),
        lambda labels: F.when(F.size(labels) > 0, labels).otherwise(fallback),
    )[0]


def _match_rules(labels: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to the label sequence and return those that match. Each match consumes its labels."""
    rule_structs = F.array(
        *(
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(CATEGORIES.index(rule.category)).alias("demand"),
                F.lit(
                    "".join(_rule_step_pattern(label) for label in rule.sentences)
                ).alias("pattern"),
            )
            for rule in rules
        )
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(state["rest"], rule["pattern"], F.lit("-")).alias(
            "rest"
        )
        next_state = F.struct(
            remaining, F.array_append(state["met"], rule).alias("met")
        )
        return F.when(
            F.regexp_like(state["rest"], rule["pattern"]), next_state
        ).otherwise(state)

    sequence = F.concat(F.lit("<"), F.array_join(labels, "><"), F.lit(">"))
    empty_matches = F.array().cast(
        "array<struct<license: string, demand: int, pattern: string>>"
    )
    return F.aggregate(
        rule_structs,
        F.struct(sequence.alias("rest"), empty_matches.alias("met")),
        apply_rule,
    )["met"]


def _rule_step_pattern(label: str) -> str:
    if label == GAP:
        return "(?:<[^>]*>){0,8}?"
    return rf"(?:\Q<{label.removesuffix('?')}>\E){'?' * label.endswith('?')}"
