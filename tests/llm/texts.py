"""Made-up documents with odd cases, and plain versions of the operators' words."""

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "text string, source string, doc_id long, n_chars long, lang string, group string, piece string, taken long"


def words(text):
    return WORDS.findall(text or "")


def documents(spark, extra=()):
    """Documents with nulls, empty and very long texts, copies, near copies and
    shared passages; the last columns carry names that operators use themselves."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 7))) for _ in range(400)]

    def text(n):
        return " ".join(draw.choice(vocabulary) for _ in range(n))

    passage, base, long = text(60), text(120).split(), text(9000)
    texts = [None, None, "", " \n\t", "a", "A", "a b c d", long, long + " end", "x" * 70000, "\x00 \x0b\x0c odd\r\n"]
    texts += [text(draw.randint(5, 200)) for _ in range(60)]
    texts += [f"{text(20)}\n{passage}  {text(15)}" for _ in range(8)] + [passage, passage.replace(" ", "\n")]
    for i in range(30):  # near copies with up to six words changed
        changed = list(base)
        for _ in range(i % 7):
            changed[draw.randrange(len(changed))] = "changed" + str(draw.randrange(99))
        texts.append(" ".join(changed))
    texts += [texts[20]] * 12 + [texts[21] + " "] + list(extra)
    ids = draw.sample(range(-500, 5000), len(texts))
    sources = [None if i % 11 == 0 else f"s{i % 5 if i % 3 else 0}" for i in range(len(texts))]
    rows = [(t, s, i, None if t is None else len(t), draw.choice(["en", "de", None]), "g", "p", 1)
            for t, s, i in zip(texts, sources, ids, strict=True)]
    return spark.createDataFrame(rows, SCHEMA), {i: t for t, _, i, *_ in rows}
