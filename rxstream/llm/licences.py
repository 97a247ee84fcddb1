"""Find the licences that texts name, sentence by sentence.

One pattern finds the known licence sentences in a text, also where line breaks, comment
marks or other punctuation part their words: licence headers, SPDX lines, and statements
such as "released under the MIT License", also within longer sentences.  Each has an
identifier.  The identifiers of a text, in order, are then matched against licence rules:
ordered lists of identifiers, the most specific first.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The GNU licences: their short name, the words before "public license", and their versions.
GNU_LICENCES = [("gpl", "general", ["2", "3"]), ("lgpl", "lesser general", ["2 1", "3"]), ("agpl", "affero general", ["3"])]
# How GNU headers state the version behind "you can redistribute it ... under the terms of" a licence.
GNU_VERSIONS = [
    ("as published by the free software foundation either version {} of the license or at your option any later version", "or-later"),
    ("as published by the free software foundation version {} of the license or at your option any later version", "or-later"),
    ("version {} as published by the free software foundation or at your option any later version", "or-later"),
    ("as published by the free software foundation version {} of the license", "only"),
    ("as published by the free software foundation version {}", "only"),
    ("version {} as published by the free software foundation", "only"),
]

# Names under which statements like "released under the ..." know a licence, in normalised form.
LICENCE_NAMES = {
    "MIT": ["mit license", "mit", "expat license"],
    "Apache-2.0": ["apache license version 2 0", "apache license version 2 0 the license", "apache license v2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0", "apache version 2 0"],
    "BSD-3-Clause": ["bsd 3 clause license", "bsd 3 clause", "3 clause bsd license", "three clause bsd license", "new bsd license", "modified bsd license"],
    "BSD-2-Clause": ["bsd 2 clause license", "bsd 2 clause", "2 clause bsd license", "two clause bsd license", "simplified bsd license"],
    "ISC": ["isc license", "isc"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license v2 0", "mozilla public license 2 0", "mpl 2 0", "mpl v2 0"],
    "EPL-2.0": ["eclipse public license version 2 0", "eclipse public license v 2 0", "eclipse public license v2 0", "eclipse public license 2 0", "epl 2 0"],
    "BSL-1.0": ["boost software license version 1 0", "boost software license 1 0", "boost software license"],
    "Zlib": ["zlib license", "zlib"],
    "Unlicense": ["unlicense", "unlicense license"],
    "CC0-1.0": ["cc0 1 0 universal license", "cc0 1 0 universal", "cc0 1 0", "cc0 license", "cc0", "creative commons zero v1 0 universal", "creative commons cc0 1 0 universal license"],
}
# Creative Commons licences: what follows "attribution" in their names.
CREATIVE_COMMONS = {
    "BY": "", "BY-SA": "sharealike", "BY-NC": "noncommercial", "BY-ND": "noderivatives", "BY-NC-SA": "noncommercial sharealike", "BY-NC-ND": "noncommercial noderivatives",
}

# Other known licence sentences in normalised form (lower case, letters and digits only), and their identifiers.
SENTENCES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions", "mit-grant"),
    ("the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "mit-notice"),
    ("you may not use this file except in compliance with the license", "apache2-comply"),
    ("you may obtain a copy of the license at", "apache2-copy"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd-grant"),
    ("redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer", "bsd-source"),
    ("redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution", "bsd-binary"),
    ("neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", "bsd-endorse"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", "isc-grant"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl2-header"),
    ("this is free and unencumbered software released into the public domain", "unlicense-grant"),
    ("has waived all copyright and related or neighboring rights to this work", "cc0-waiver"),
    ("all rights reserved", "all-rights-reserved"),
]

# Licences and the identifiers that state them, in order; a rule stands before those that it contains.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["Apache-2.0", "apache2-comply", "apache2-copy"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl2-header"]),
    ("Unlicense", ["unlicense-grant"]),
    ("CC0-1.0", ["cc0-waiver"]),
]

# Ways to put a work under a licence, and what may follow its name in the same sentence.
PUT_UNDER = "(?:licensed|released|distributed|published|available|provided|covered) (?:under|by) (?:the terms of )?(?:the |a |an )?"
AFTER_NAME = "see|which is available|which can be found|a copy of which|as found in|as described in"
# Words before a statement that take it back or leave it open.
DENIALS = "not|never|no|neither|nor|none|cannot|without|unless|if|formerly|previously|longer"
SPDX_TAG = "spdx license identifier"


def _gnu_names() -> Iterator[tuple[str, str]]:
    """Each GNU licence with the names that it goes by."""
    for short, words, versions in GNU_LICENCES:
        for version in versions:
            number = version.replace(" ", ".") if " " in version else f"{version}.0"
            for v in {version, number.replace(".", " ")}:
                names = [f"{name} {mark}{v}" for name in (f"gnu {words} public license", f"gnu {short}", short) for mark in ("version ", "v", "")]
                for name in [*names, f"{short}v{v}", f"gnu {short}v{v}"]:
                    for licence, ends in ((f"{short.upper()}-{number}-only", ["", " only", " license"]), (f"{short.upper()}-{number}-or-later", [" or later", " or any later version", " or at your option any later version"])):
                        yield from ((licence, name + end) for end in ends)


def _cc_names() -> Iterator[tuple[str, str]]:
    for short, words in CREATIVE_COMMONS.items():
        for version, kind in (("4.0", "international"), ("3.0", "unported")):
            number, long = version.replace(".", " "), f"creative commons attribution {words}".strip()
            code = f"cc {short.lower().replace('-', ' ')} {number}"
            for name in (code, f"{code} license", f"{long} {number}", f"{long} {number} license", f"{long} {number} {kind}", f"{long} {number} {kind} license"):
                yield f"CC-{short}-{version}", name


def licence_names() -> dict[str, str]:
    """The licence that each normalised name stands for."""
    return {name: licence for licence, name in [*((x, name) for x, names in LICENCE_NAMES.items() for name in names), *_gnu_names(), *_cc_names()]}


def known_sentences() -> dict[str, str]:
    """The identifier of each known sentence; a licence name alone stands for any statement that puts a work under it."""
    headers = {
        f"you can redistribute it and or modify it under the terms of the gnu {words} public license {form.format(version)}":
            f"{short.upper()}-{version.replace(' ', '.') if ' ' in version else version + '.0'}-{kind}"
        for short, words, versions in GNU_LICENCES for version in versions for form, kind in GNU_VERSIONS
    }
    return licence_names() | headers | dict(SENTENCES)


def normalised(sentence: Column) -> Column:
    """Lower case, with every run of characters that are neither letters nor digits as one space, and ``license`` for ``licence``."""
    return F.replace(F.btrim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " ")), F.lit("licence"), F.lit("license"))


def _spaced(form: str) -> str:
    """A pattern for a normalised form with any marks or white space between its words."""
    return form.replace(" ", r"[^\p{L}\p{N}]++").replace("license", "licen[cs]e")


def _sentence_pattern() -> str:
    """A pattern whose first group is a known sentence that stands by itself, or a statement within a longer one.

    A sentence starts with a line or behind the end of another, and ends likewise.  Before
    a statement there may be up to 12 words, none of which denies it.  Where several forms
    would match at one place, the longest does.
    """
    def any_of(forms) -> str:
        return "|".join(_spaced(form) for form in sorted(forms, key=len, reverse=True))

    names = licence_names()
    waiver = next(form for form, identifier in SENTENCES if identifier == "cc0-waiver")
    statement = rf"(?<!(?:\bnot|\bnever|n['’]t)[^\p{{L}}\p{{N}}]{{1,8}})(?:{_spaced(PUT_UNDER)}(?:{any_of(names)})|{_spaced(waiver)})"
    starts = rf"(?:{_spaced(PUT_UNDER.split(' (?:the')[0])}|{_spaced('has waived all')})"
    before = rf"(?:(?!{starts}|(?:{DENIALS}|\p{{L}}+n['’]t)(?![\p{{L}}\p{{N}}]))[\p{{L}}\p{{N}}'’]++(?:(?![.!?:;]\s)[^\p{{L}}\p{{N}}])++){{0,12}}+"
    tag = rf"{_spaced(SPDX_TAG)}:[\w.+() -]++"
    alone = any_of(form for form in known_sentences() if form not in names)
    end = rf"(?![\p{{L}}\p{{N}}])(?:[^\p{{L}}\p{{N}}\n]*?(?:(?<=[.!?:;])(?=\s)|$)|(?=[^\p{{L}}\p{{N}}]++(?:{_spaced(AFTER_NAME)})(?![\p{{L}}\p{{N}}])))"
    return rf"(?imd)(?:^|(?<=[.!?:;]\s))[^\p{{L}}\p{{N}}\n]*+(?:{before}(?={starts}))?+({statement}|{tag}|{alone}){end}"


def _forms(text: Column) -> Column:
    """The known forms that a found sentence may stand for: one for each licence of an SPDX line, else one."""
    form = normalised(text)
    tagged = F.regexp_extract_all(F.regexp_replace(F.lower(text), rf"^{_spaced(SPDX_TAG)}", ""), F.lit(r"[\w.+-]+"), F.lit(0))
    listed = F.transform(tagged, lambda x: normalised(F.replace(x, F.lit("+"), F.lit(" or later"))))
    return F.when(form.startswith(SPDX_TAG), listed).otherwise(F.array(F.regexp_replace(form, f"^{PUT_UNDER}", "")))


def _matched(identifiers: Column) -> Column:
    """A struct of the licences that the rules find in a list of identifiers, and the identifiers left over.

    The list is searched as text in which each identifier stands between marks of its own.
    """
    listed = F.concat(F.lit(";"), F.array_join(identifiers, ";;"), F.lit(";"))
    state = F.struct(F.array().cast("array<string>").alias("licences"), listed.alias("rest"))
    stated = sorted(set(known_sentences().values()) - {identifier for _, identifier in SENTENCES})
    ordered = [*RULES, *((licence, [licence]) for licence in stated)]
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f";{';;'.join(ids)};").alias("ids")) for name, ids in ordered])

    def apply(found: Column, rule: Column) -> Column:
        hit = F.contains(found["rest"], rule["ids"])
        return F.struct(
            F.when(hit, F.array_union(found["licences"], F.array(rule["name"]))).otherwise(found["licences"]).alias("licences"),
            F.when(hit, F.replace(found["rest"], rule["ids"], F.lit("#"))).otherwise(found["rest"]).alias("rest"),
        )

    return F.aggregate(rules, state, apply)


def find_licences(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document with a known licence sentence.

    ``licences`` lists the licences whose rules match (each once, in the order of the
    rules), ``sentences`` the recognised sentences with their place among these, identifier
    and text, and ``unmatched`` the identifiers that no rule used.  A sentence stands between
    line breaks or ends of sentences (``.``, ``!``, ``?``, ``:`` or ``;`` before white space),
    and may hold such itself; statements that put a work under a licence may have words
    before them, but none that deny it.  Null and empty texts have no sentences.  Rows with the same id
    and text count as one document.
    """
    known = F.broadcast(documents.sparkSession.createDataFrame(list(known_sentences().items()), "form string, identifier string"))
    found = documents.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"),
        F.posexplode(F.regexp_extract_all(F.col(text_column), F.lit(_sentence_pattern()), F.lit(1))).alias("place", "text"),
    )
    hits = found.withColumn("form", F.explode(_forms(F.col("text")))).join(known, "form")
    gathered = hits.groupBy("id", "version").agg(
        F.sort_array(F.collect_set(F.struct("place", "identifier", "text"))).alias("sentences")
    )
    return gathered.withColumn("found", _matched(F.col("sentences.identifier"))).select(
        F.col("id").alias(id_column), F.col("found.licences").alias("licences"), "sentences",
        F.filter(F.split("found.rest", "[;#]+"), lambda x: x != "").alias("unmatched"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named in each text of ``documents``."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
