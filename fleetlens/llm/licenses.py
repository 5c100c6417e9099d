"""License notices in texts, by ordered signature rules.

Texts are reduced to lower-case words with single spaces.  Each license has a keyword and patterns
for its name; every name is looked for in five kinds of notice, from a full grant ("licensed under
the ...") down to the bare name.  Sentences of the licenses themselves count too, as their texts often
come without a title.  A rule's pattern runs only over texts that hold its keyword.
Where notices overlap, one that lies within a notice of an earlier kind, or within a longer one of
its own kind, is suppressed.  Everything is computed with built-in functions, text by text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetlens.llm.common import read_table

# Words are runs of ASCII letters, digits and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases whose every place is counted.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# label | keyword that every notice holds | pattern of the license's name
LICENSES = """
gpl | general public | (?:gnu )?general public licen[sc]e
gpl | gpl | (?:gnu )?gpl
agpl | affero | (?:gnu )?affero general public licen[sc]e
agpl | agpl | (?:gnu )?agpl
lgpl | lesser general | (?:gnu )?lesser general public licen[sc]e
lgpl | library general | (?:gnu )?library general public licen[sc]e
lgpl | lgpl | (?:gnu )?lgpl
gfdl | free documentation | (?:gnu )?free documentation licen[sc]e
gfdl | gfdl | (?:gnu )?gfdl
apache | apache | apache(?: software)? licen[sc]e
mit | mit | mit(?: x11| expat)? licen[sc]e
mit | expat | expat licen[sc]e
bsd | bsd | (?:(?:new|modified|simplified|revised|original|[234] clause) )?bsd(?: [234] clause)?(?: style)? licen[sc]e
isc | isc | isc licen[sc]e
mpl | mozilla | mozilla public licen[sc]e
mpl | mpl | mpl
epl | eclipse | eclipse public licen[sc]e
cddl | common development | common development and distribution licen[sc]e
cddl | cddl | cddl
cpl | common public | common public licen[sc]e
eupl | european union public | european union public licen[sc]e
eupl | eupl | eupl
artistic | artistic | (?:perl )?artistic licen[sc]e
zlib | zlib | zlib(?: libpng)? licen[sc]e
boost | boost | boost software licen[sc]e
python | python | python software foundation licen[sc]e
ruby | ruby | ruby licen[sc]e
php | php | php licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
openssl | openssl | openssl licen[sc]e
wtfpl | wtfpl | wtfpl
unlicense | unlicense | unlicense
ofl | open font | (?:sil )?open font licen[sc]e
odbl | open database | open (?:data commons )?database licen[sc]e
odc-by | open data commons attribution | open data commons attribution licen[sc]e
ogl | open government | open government licen[sc]e
cc0 | cc0 | (?:creative commons )?cc0(?: universal)?
cc-by-nc-nd | cc by nc nd | cc by nc nd
cc-by-nc-sa | cc by nc sa | cc by nc sa
cc-by-nc | cc by nc | cc by nc
cc-by-nd | cc by nd | cc by nd
cc-by-sa | cc by sa | cc by sa
cc-by | cc by | cc by
cc-by | creative commons | creative commons attribution(?: licen[sc]e)?
public-domain | public domain | public domain(?: dedication)?
proprietary | all rights reserved | all rights reserved
"""

# label | keyword | sentence that only this license's text holds.  NAMES stands for one to twelve words.
WORDINGS = """
mit | any person obtaining | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | substantial portions | this permission notice shall be included in all copies or substantial portions of the software
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd | redistributions of source | redistributions of source code must retain the above copyright notice
bsd | redistributions in binary | redistributions in binary form must reproduce the above copyright notice
bsd | endorse or promote | neither the name of NAMES may be used to endorse or promote products derived from this software
isc | and or distribute this | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
hpnd | distribute and sell | permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted
postgresql | without a written agreement | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
apache | required by applicable law | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache | each contributor hereby grants to you | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache | prominent notices | you must cause any modified files to carry prominent notices stating that you changed the files
apache | apache software foundation | this product includes software developed by the apache software foundation
gpl | derived from the program | in whole or in part contains or is derived from the program or any part thereof to be licensed as a whole at no charge
lgpl | work that uses the library | linked with it is called a work that uses the library
lgpl | any software library | this license agreement applies to any software library or other program which contains a notice placed by the copyright holder
agpl | remotely through a computer network | your modified version must prominently offer all users interacting with it remotely through a computer network
gfdl | functional and useful document | the purpose of this license is to make a manual textbook or other functional and useful document free
mpl | copy of the mpl | if a copy of the mpl was not distributed with this file you can obtain one at
epl | this eclipse public | the accompanying program is provided under the terms of this eclipse public license
cpl | this common public | the accompanying program is provided under the terms of this common public license
zlib | authors be held liable | in no event will the authors be held liable for any damages arising from the use of this software
zlib | altered source versions | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib | must not be misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
boost | any person or organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
unlicense | unencumbered | this is free and unencumbered software released into the public domain
unlicense | anyone is free to copy | anyone is free to copy modify publish use compile sell or distribute this software
wtfpl | changing it is allowed | verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
artistic | artistic control | the copyright holder maintains some semblance of artistic control over the development of the package
ofl | collaborative font | to stimulate worldwide development of collaborative font projects
ofl | font software | neither the font software nor any of its individual components in original or modified versions may be sold by itself
cc0 | affirmer hereby | affirmer hereby overtly fully permanently irrevocably and unconditionally waives
cc0 | neighboring rights | to the extent possible under law NAMES has waived all copyright and related or neighboring rights
python | psf hereby grants | psf hereby grants licensee a nonexclusive royalty free world wide license
php | may not be called php | products derived from this software may not be called php
openssl | openssl project | this product includes software developed by the openssl project
ogl | exploit the information | copy publish distribute and transmit the information adapt the information exploit the information commercially
ms-pl | bring a patent claim | if you bring a patent claim against any contributor over patents that you claim are infringed by the software
json | good not evil | the software shall be used for good not evil
beerware | retain this notice | as long as you retain this notice you can do whatever you want with this stuff
proprietary | confidential and proprietary | this software is the confidential and proprietary information of
"""
NAMES = "(?:[^ ]+ ){0,11}[^ ]+"

# A version behind a name.
VERSION = r"(?: version)? v?[0-9]+(?: [0-9]+){0,2}(?: only| or (?:any )?later)?"

# Kinds of notice, in order of priority: words before the name, what follows it, and how sure it is.
KINDS = [
    (r"(?:licen[sc]ed|released|distributed|published|available|redistributed|provided) under (?:the )?(?:terms of (?:the )?)?(?:an? )?", f"(?:{VERSION})?", 1.0),
    ("spdx licen[sc]e identifier ", f"(?:{VERSION})?", 1.0),
    ("(?:see|read|accept|under|copy of) the ", f"(?:{VERSION})?", 0.9),
    ("", VERSION, 0.8),
    ("", "", 0.6),
]

# A text with a notice holds one of these, so most texts are done after a few searches.
ANCHORS = [
    "licen", "gpl", "gfdl", "mpl", "cddl", "eupl", "wtfpl", "cc0", "cc by", "creative commons", "public domain", "all rights reserved",
    "software", "copyright", "prominent", "affirmer", "collaborative font", "the information", "the library", "this notice", "redistribution",
]


def _rules() -> Column:
    """All rules by priority: sentences of licenses first, then each kind of notice."""
    names, wordings = ([line.split(" | ") for line in text.strip().splitlines()] for text in (LICENSES, WORDINGS))
    rules = [(0, label, keyword, wording.replace("NAMES", NAMES), 1.0) for label, keyword, wording in wordings]
    rules += [
        (kind, label, keyword, before + name + behind, sure)
        for kind, (before, behind, sure) in enumerate(KINDS, 1) for label, keyword, name in names
    ]
    return F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("kind", "label", "keyword", "pattern", "sure"), rule)]) for rule in rules])


def _places(words: Column, pattern: Column) -> Column:
    """First word and word behind each match of ``pattern`` in single-spaced ``words``.

    Matches are marked in the text with two control characters, which no word holds.
    """
    marked = F.regexp_replace(words, F.concat(F.lit("(?<![^ ])("), pattern, F.lit(")(?![^ ])")), F.lit("\x01$1\x02"))
    numbered = F.transform(F.split(marked, " "), lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    firsts = F.transform(F.filter(numbered, lambda x: x.w.startswith("\x01")), lambda x: x.i)
    lasts = F.transform(F.filter(numbered, lambda x: x.w.endswith("\x02")), lambda x: x.i + 1)
    return F.arrays_zip(firsts.alias("start"), lasts.alias("end"))


def _described(words: Column, label: Column, kind: Column, sure: Column, pattern: Column) -> Column:
    return F.transform(_places(words, pattern), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), kind.alias("kind"), label.alias("label"), sure.alias("sure")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License notices of each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words; n_base, first_word, last_word and base_labels of the counted phrases;
    labels, of phrases and notices; score, the surest notice (0 without one); and notices, the ones
    that stand, as (start, end, label, sure) in words from 0.  Null and empty texts have no words.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), BETWEEN_WORDS, " ")
    rows = docs.select("doc_id", F.trim(text).alias("words")).withColumn("row", F.monotonically_increasing_id())
    n_words = F.when(F.col("words") == "", 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1)
    lower = F.translate("words", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.lit(False)
    for anchor in ANCHORS:
        found = found | F.contains(F.lower("words"), F.lit(anchor))
    rows = rows.select("row", "doc_id", n_words.cast("long").alias("n_words"), F.when(found, lower).alias("words"))

    phrases = F.concat(*[_described(F.col("words"), F.lit(label), F.lit(-1), F.lit(0.6), F.lit(phrase)) for phrase, label in PHRASES.items()])
    rules = F.filter(_rules(), lambda r: F.contains("words", r.keyword))
    notices = F.flatten(F.transform(rules, lambda r: _described(F.col("words"), r.label, r.kind, r.sure, r.pattern)))
    rows = rows.select("row", "doc_id", "n_words", F.explode_outer(F.concat(phrases, notices)).alias("x")).select("row", "doc_id", "n_words", "x.*")

    # What lies within an earlier or equal kind starts no later than that and ends no later.
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind", "label").rowsBetween(Window.unboundedPreceding, -1)
    within = F.lit(False)
    for kind in range(len(KINDS) + 1):
        reach = F.max(F.when(F.col("kind") == kind, F.col("end"))).over(earlier)
        within = within | ((F.col("kind") >= kind) & F.coalesce(reach >= F.col("end"), F.lit(False)))
    base = F.col("kind") == -1
    rows = rows.withColumn("stands", base | ~within)
    joined = lambda chosen: F.array_join(F.array_sort(F.collect_set(F.when(chosen, F.col("label")))), ",")
    stands = F.col("stands") & (F.col("kind") >= 0)
    return rows.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("stands")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("stands"), F.col("sure"))), F.lit(0.0)).alias("score"),
        F.sort_array(F.collect_list(F.when(stands, F.struct("start", "end", "label", "sure")))).alias("notices"),
    ).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
