"""Licence scan: recognise sentences of licences, then match their order against licence rules.

A text is cut into sentences at sentence ends and blank lines, so that a sentence may run over several
lines. The known statements in a sentence are named in their order; one with a legal word but no known
statement is ``unknown``. From the names of the whole text the licence rules take what they match, the
more specific ones first. Where a file or package declares its licences by their SPDX identifiers, these
are taken as they stand. All of it is column expressions on one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm.text import read_documents

#: Where sentences end; the "v." of a version number does not end one, and a copyright line starts one.
SENTENCE_END = r"(?<=[.!?])(?<!\bv\.)\s+|\n\s*\n|\n(?=[^\p{L}\p{N}\n]*Copyright\b)"
LEGAL_WORDS = r"(?i)licen[cs]e|copyright|permission|warrant|redistribut|endorse|later version|public domain"

#: Name of a statement and its pattern, in any case; where several fit at one place, the first counts.
#: Each begins with a word, and a space stands for anything but letters, digits and dots. Without a
#: version or a licence word next to it, "cc by" must be in capitals, as it is also said of letters.
SENTENCES = (
    ("cc_by_nc_sa", r"(cc|creative commons) (by|attribution) (nc|noncommercial) (sa|sharealike)\b"),
    ("cc_by_nc_nd", r"(cc|creative commons) (by|attribution) (nc|noncommercial) (nd|noderivatives)\b"),
    ("cc_by_nc", r"(cc|creative commons) (by|attribution) (nc|noncommercial)\b"),
    ("cc_by_sa", r"(cc|creative commons) (by|attribution) (sa|sharealike)\b"),
    ("cc_by_nd", r"(cc|creative commons) (by|attribution) (nd|noderivatives)\b"),
    ("cc_by", r"((?-i:CC BY)|cc by ([1-4]\.[05]|licen[cs]e)|(under|licen[cs]ed?) (a |the )?cc by(?! (nc|sa|nd|noncommercial|sharealike|noderivatives)\b)|cc attribution|creative commons (by|attribution))\b"),
    ("cc0", r"cc0\b"),
    ("apache_2", r"apache ((software )?license (version |v)?2|2(\.0)? licen[cs]e\b)|apache-2\.0\b"),
    ("agpl_3", r"gnu affero general public license\b|agpl ?v?3"),
    ("lgpl", r"(gnu (lesser|library) general public license|lgpl(v?[23](\.[01])?)?)\b"),
    ("gpl_3_later", r"gpl( version)? ?v?3(\.0)?( or (any )?later\b|\+)"),
    ("gpl_2_later", r"gpl( version)? ?v?2(\.0)?( or (any )?later\b|\+)"),
    ("gpl_3", r"(gnu general public license (as published by \D*)?(version |v)?|gpl( version)? ?v?)3"),
    ("gpl_2", r"(gnu general public license (as published by \D*)?(version |v)?|gpl( version)? ?v?)2"),
    ("gpl", r"gnu general public license\b"),
    ("later_version", r"any later version\b"),
    ("mpl_2", r"mozilla public license (version |v\. ?)?2"),
    ("epl_2", r"eclipse public license (version |v\.? ?)?2"),
    ("epl_1", r"eclipse public license (version |v\.? ?)?1"),
    ("boost", r"boost software license\b"),
    ("isc_name", r"isc licen[cs]ed?\b"),
    ("isc_grant", r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", r"this is free and unencumbered software released into the public domain|(the )?unlicense\b"),
    ("zlib_marks", r"altered source versions must be plainly marked"),
    ("mit_name", r"mit licen[cs]ed?\b"),
    ("bsd_3_name", r"(bsd 3 clause|3 clause bsd|(new|modified) bsd licen[cs]e)\b"),
    ("bsd_2_name", r"(bsd 2 clause|2 clause bsd|simplified bsd licen[cs]e)\b"),
    ("mit_grant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit_notice", r"the above copyright notice and this permission notice shall be included"),
    ("as_is", r"provided as is"),
    ("bsd_grant", r"redistribution and use in source and binary forms"),
    ("bsd_source", r"redistributions of source code must retain"),
    ("bsd_binary", r"redistributions in binary form must reproduce"),
    ("bsd_endorse", r"to endorse or promote products derived"),
    ("all_rights", r"all rights reserved\b"),
    ("copyright", r"copyright (c )?\d|(?<=^[^\p{L}\p{N}]{0,20})copyright\b"),
)
PATTERNS = {name: pattern.replace(" ", r"(?:[^\p{L}\p{N}.]+)") for name, pattern in SENTENCES}
#: Most words are passed over by their first letter.
ANY_STATEMENT = rf"(?i)\b(?=[abcegilmnprstu23])(?:{'|'.join(PATTERNS.values())})"

#: A declaration by SPDX identifiers. After a mere "license:" the first must look like one, as prose may follow.
IDENTIFIER = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
LOOKS_LIKE_ONE = r"(?:MIT|ISC|Zlib|Unlicense|(?:Apache|BSD|[AL]?GPL|MPL|EPL|BSL|CC0|CC-BY)-[A-Za-z0-9.+-]*\d[A-Za-z0-9.+-]*)(?![A-Za-z0-9])"
DECLARED = (rf"(?:SPDX-License-Identifier:\s*|\b(?i:licen[cs]e)[\"']?\s*[:=]\s*[\"']?(?=\(*{LOOKS_LIKE_ONE}))"
            rf"(\(*{IDENTIFIER}\)*(?:\s+(?:OR|AND|WITH)\s+\(*{IDENTIFIER}\)*)*)")
#: Goes before a declared identifier among the names of a text's sentences.
DECLARES = "spdx:"

#: Licence and the sentences that state it, in order; each rule takes its sentences from the sequence,
#: with a reservation of rights right before them, which the licence then grants.
RULES = (
    ("MIT", "mit_grant mit_notice( as_is)?"),
    ("BSD-3-Clause", "bsd_grant bsd_source bsd_binary bsd_endorse( as_is)?"),
    ("BSD-2-Clause", "bsd_grant bsd_source bsd_binary( as_is)?"),
    ("GPL-3.0-or-later", "gpl_3_later"),
    ("GPL-2.0-or-later", "gpl_2_later"),
    ("GPL-3.0-or-later", "gpl_3 later_version( gpl)?"),
    ("GPL-2.0-or-later", "gpl_2 later_version( gpl)?"),
    ("GPL-3.0", "gpl_3( gpl)?"),
    ("GPL-2.0", "gpl_2( gpl)?"),
    ("GPL", "gpl"),
    ("AGPL-3.0", "agpl_3"),
    ("LGPL", "lgpl"),
    ("Apache-2.0", "apache_2"),
    ("MPL-2.0", "mpl_2"),
    ("EPL-2.0", "epl_2"),
    ("EPL-1.0", "epl_1"),
    ("BSL-1.0", "boost"),
    ("ISC", "isc_grant( as_is)?"),
    ("ISC", "isc_name"),
    ("Unlicense", "unlicense( as_is)?"),
    ("Zlib", "(as_is )?zlib_marks"),
    ("MIT", "mit_name"),
    ("BSD-3-Clause", "bsd_3_name"),
    ("BSD-2-Clause", "bsd_2_name"),
    ("CC-BY-NC-SA", "cc_by_nc_sa"),
    ("CC-BY-NC-ND", "cc_by_nc_nd"),
    ("CC-BY-NC", "cc_by_nc"),
    ("CC-BY-SA", "cc_by_sa"),
    ("CC-BY-ND", "cc_by_nd"),
    ("CC-BY", "cc_by"),
    ("CC0-1.0", "cc0"),
    ("Proprietary", "all_rights"),
)


def _statement_name(statement: Column) -> Column:
    name = F.lit("unknown")
    for known, pattern in reversed(PATTERNS.items()):
        name = F.when(statement.rlike(f"(?i)^(?:{pattern})"), F.lit(known)).otherwise(name)
    return name


def _declared(sentence: Column) -> Column:
    """Identifiers in the sentence's declarations, without exceptions to a licence and words that add nothing."""
    expressions = F.array_join(F.regexp_extract_all(sentence, F.lit(DECLARED), F.lit(1)), " AND ")
    plain = F.regexp_replace(F.regexp_replace(expressions, r"\s+WITH\s+[^\s()]+", ""), r"-only\b|(?<=\bCC-BY[A-Z-]{0,6})-\d\.\d\b", "")
    return F.transform(F.regexp_extract_all(plain, F.lit(rf"\b(?!(?:OR|AND)\b){IDENTIFIER}"), F.lit(0)), lambda name: F.concat(F.lit(DECLARES), name))


def _sentence_names(sentence: Column) -> Column:
    none = F.array().cast("array<string>")
    declares = sentence.rlike(DECLARED)
    rest = F.when(declares, F.regexp_replace(sentence, DECLARED, " ")).otherwise(sentence)
    known = F.transform(F.regexp_extract_all(rest, F.lit(ANY_STATEMENT), F.lit(0)), _statement_name)
    stated = F.when(rest.rlike(ANY_STATEMENT), known).when(rest.rlike(LEGAL_WORDS), F.array(F.lit("unknown"))).otherwise(none)
    return F.when(declares, F.concat(_declared(sentence), stated)).otherwise(stated)


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, sentences (names of the legal ones, in order) and licences.

    A legal sentence that no rule knows is ``unknown``, and does not part the sentences around it. A
    declared SPDX identifier is named as it stands, after ``spdx:``. A null or empty text has empty lists;
    repeated rows are repeated in the result.
    """
    none = F.array().cast("array<string>")
    legal = F.col("text").rlike(LEGAL_WORDS) | F.col("text").rlike(ANY_STATEMENT)
    names = F.when(legal, F.flatten(F.transform(F.split("text", SENTENCE_END), _sentence_names))).otherwise(none)
    rules = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit(f" (all_rights )?{order}(?= )").alias("order")) for licence, order in RULES])
    telling = F.filter("sentences", lambda name: ~(name.isin("unknown", "copyright") | name.startswith(DECLARES)))
    declared = F.transform(F.filter("sentences", lambda name: name.startswith(DECLARES)), lambda name: F.substr(name, F.lit(len(DECLARES) + 1)))
    sequence = F.regexp_replace(F.concat(F.lit(" "), F.array_join(telling, " "), F.lit(" ")), r" (all_rights|gpl)(?= \1 )", "")
    start = F.struct(sequence.alias("left"), none.alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        fits = F.regexp_like(state["left"], rule["order"])
        return F.struct(
            F.when(fits, F.regexp_replace(state["left"], rule["order"], F.lit(" taken"))).otherwise(state["left"]).alias("left"),
            F.when(fits, F.concat(state["found"], F.array(rule["licence"]))).otherwise(state["found"]).alias("found"),
        )

    licences = F.when(F.size("sentences") > 0, F.array_distinct(F.concat(declared, F.aggregate(rules, start, apply, lambda state: state["found"]))))
    named = docs.select(F.col("doc_id").cast("long"), names.alias("sentences"))
    return named.withColumn("licences", F.coalesce(licences, none))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return scan_licences(read_documents(spark, base_dir))
