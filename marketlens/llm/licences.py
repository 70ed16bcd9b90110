"""Recognise licence texts and notices by canonical digests.

Texts are brought to one form (case, punctuation, copyright lines, equivalent
spellings), digested, and joined with the digests of known licences. Each whole
text is looked up, and each of its lines, as a notice often stands alone.
"""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents
from marketlens.llm.words import BYTE_VALUES, line_ranges, span_hashes, split_words, word_chunks

# Names by which notices call a licence, by SPDX identifier.
LICENCE_NAMES = {
    "MIT": ["MIT License", "MIT/X11 License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, Version 2", "GPL, Version 2"],
    "GPL-3.0": ["GNU General Public License, Version 3", "GPL, Version 3"],
    "LGPL-3.0": ["GNU Lesser General Public License, Version 3", "LGPL, Version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, Version 3", "AGPL, Version 3"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0 Universal"],
}

# The full text of short licences, without title and copyright line.
LICENCE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
}

# Files with the full text of longer licences, named by SPDX identifier.
TEXT_FOLDER = Path(__file__).parent / "licence_texts"

# Words that are spelled in more than one way, and words whose presence makes no difference.
SAME_WORDS = {"licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense",
              "https": "http"}
IDLE_WORDS = ("a an the this it is are work works software project text file document code licensed released distributed "
              "published available under terms of version ver v").split()

BETWEEN = np.ones(256, bool)  # all but letters, digits and bytes of non-ASCII characters
BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
IS_DIGIT = np.isin(np.arange(256), np.arange(48, 58))


def _word_hashes(names: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(names).encode(), np.uint8)
    return split_words(data, np.array([0, len(data)])).hashes(lower=True)


SPELLINGS = np.stack((_word_hashes(list(SAME_WORDS)), _word_hashes(list(SAME_WORDS.values()))))
IDLE = _word_hashes(IDLE_WORDS)
COPYRIGHT = _word_hashes(["copyright", "©"])


def canonical_digests(texts: pa.Array):
    """(row, line, digest) arrays for every line and, as line 0, every whole
    text that has words left in canonical form."""
    for words in word_chunks(texts, between=BETWEEN):
        hashes = words.hashes(lower=True)
        for one, other in SPELLINGS.T:
            hashes[hashes == one] = other
        starts, ends = line_ranges(words)
        lines = np.stack((np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)))
        digits = np.concatenate(([0], np.cumsum(IS_DIGIT[words.data])))
        year = (words.ends - words.starts == 4) & (digits[words.ends] - digits[words.starts] == 4)
        keep = ~np.isin(hashes, IDLE)
        claims = [np.concatenate(([0], np.cumsum(x)))[lines] for x in (np.isin(hashes, COPYRIGHT), year)]
        for i in np.flatnonzero((claims[0][1] > claims[0][0]) & (claims[1][1] > claims[1][0])):
            keep[lines[0, i]:lines[1, i]] = False  # a line that claims copyright
        left, at = hashes[keep], np.concatenate(([0], np.cumsum(keep)))
        of = np.searchsorted(words.bounds, starts, side="right") - 1
        first_line = np.searchsorted(of, of)
        for (a, b), row, line in ((at[lines], of, np.arange(len(of)) - first_line + 1),
                                  (at[np.stack((words.docs[:-1], words.docs[1:]))], np.arange(len(words)), np.zeros(len(words), np.int64))):
            some = (b > a) & ((line != 1) | (np.bincount(of, minlength=len(words))[row] > 1))  # not the only line
            yield words.row + row[some], line[some], span_hashes(left, a[some], b[some])


def text_forms(text: str) -> set[str]:
    """The forms in which a licence's full text goes round: with or without the
    appendix on how to apply it, its sample copyright line left open or filled
    in, conditions numbered or not, and the disclaimer's holder called owner."""
    end = re.search("END OF TERMS AND CONDITIONS", text)
    forms = {text, *([text[:end.start()], text[:end.end()]] if end else [])}
    forms |= {re.sub(r"\[yyyy\]|<year>", "2000", x) for x in forms}
    if text.startswith("Redistribution and use"):
        forms |= {re.sub(r"(?m)^\d\. ", "* ", x) for x in forms}
        forms |= {re.sub(r"COPYRIGHT\s+HOLDER\s+BE", "COPYRIGHT OWNER BE", x) for x in forms}
        forms |= {f"All rights reserved.\n{x}" for x in forms}
    return forms


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the known licences and their notices."""
    rows = list(LICENCE_TEXTS.items())
    rows += [(file.stem, form) for file in sorted(TEXT_FOLDER.glob("*.txt")) for form in sorted(text_forms(file.read_text()))]
    rows += [(key, f"{name}\n{text}") for key, text in rows for name in LICENCE_NAMES[key]]
    rows += [(key, f"{lead}{name}") for key, names in LICENCE_NAMES.items() for name in names
             for lead in ("", "Licensed under the ")]
    return spark.createDataFrame(rows, "licence string, text string")


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Where rows of ``docs`` (``doc_id``, ``text``) hold a licence of ``known``
    (``licence``, ``text``): ``doc_id``, ``licence``, ``line`` (from 1; null if
    it is the whole text). Null and empty texts hold none."""
    def digest(batches):
        for batch in batches:
            for row, line, found in canonical_digests(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(line, pa.int32()),
                                                  pa.array(found.view(np.int64))], [batch.schema.names[0], "line", "digest"])

    digests = (known.select("licence", "text").mapInArrow(digest, "licence string, line int, digest long")
               .where("line = 0").groupBy("digest").agg(F.min("licence").alias("licence")))
    return (docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, line int, digest long").join(digests, "digest")
            .select("doc_id", "licence", F.nullif("line", F.lit(0)).alias("line")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Find the licences and licence notices in all documents."""
    return scan_licences(documents(spark, root), known_licences(spark))
