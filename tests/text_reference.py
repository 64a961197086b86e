"""Plain-Python statement of the page-text rules, used as a brute-force
check of the Spark expressions (Python's ``re`` is Unicode-aware by default,
unlike Java's, so agreement checks the flags and classes used on Spark)."""

from __future__ import annotations

import re

from jobscope import vocab

ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "nbsp": "\u00a0", "auml": "ä", "ouml": "ö",
            "uuml": "ü", "szlig": "ß", "copy": "©", "ndash": "–"}


def _entity(m):
    ref = m.group(1)
    if ref[0] != "#":
        return ENTITIES.get(ref, m.group(0))
    code = int(ref[2:], 16) if ref[1] in "xX" else int(ref[1:])
    return chr(code) if 0 < code < 0x110000 and not 0xD800 <= code < 0xE000 else "\ufffd"


def visible_text(html):
    if html is None:
        return ""
    t = re.sub(r"<script\b[^>]*>.*?</script\s*>", "", html, flags=re.S | re.I)
    t = re.sub(r"<style\b[^>]*>.*?</style\s*>", "", t, flags=re.S | re.I)
    t = re.sub(r"<[^>]*>", "", t, flags=re.S)
    return re.sub(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[a-z]+);", _entity, t).strip(" ")


def normalize(text):
    return re.sub(r"\s+", " ", text.lower())


def tags(text):
    norm = normalize(text)
    out = set()
    for label, syns in vocab.TECH_KEYWORDS.items():
        for syn in syns:
            if syn in vocab.WHOLE_WORD_SYNONYMS:
                if re.search(rf"\b{re.escape(syn)}\b", norm):
                    out.add(label)
                    break
            elif syn in norm:
                out.add(label)
                break
    return sorted(out) or [vocab.FALLBACK_TECH]


def flags(text):
    norm = normalize(text)
    return {k: any(w in norm for w in words) for k, words in vocab.REQUIREMENT_KEYWORDS.items()}


_AMOUNT = r"(?<![0-9])([0-9]{2,3}\.[0-9]{3})(?![0-9])"


def salary(text):
    low = text.lower()
    m = re.search(_AMOUNT + r"\s*€?\s*(?:-|bis)?\s*" + _AMOUNT, low)
    if m:
        return f"{m.group(1)} € - {m.group(2)} € / Year"
    found = re.findall(_AMOUNT + r"\s*€", low)
    if len(found) >= 2:
        return f"{found[0]} € - {found[1]} € / Year"
    return "Not specified"


def years(text):
    low = text.lower()
    best = 0.0
    for p in [r"([0-9]+)\s*(?:-\s*[0-9]+)?\s*(?:\+|plus)?\s*jahr",
              r"([0-9]+)\s*(?:-\s*[0-9]+)?\s*(?:\+|plus)?\s*year"]:
        for m in re.findall(p, low):
            best = max(best, float(m))
    return best


def experience(title, text):
    t, x = (title or "").lower(), (text or "").lower()
    y = years(text or "")

    def has(words, s):
        return re.search(r"\b(" + "|".join(re.escape(w) for w in words) + r")\b", s) is not None

    for level, words in vocab.EXPERIENCE_TITLE_RULES:
        if has(words, t):
            return level
    if has(vocab.EXPERIENCE_TEXT_LEAD, x) or y >= 7:
        return "Lead"
    if has(vocab.EXPERIENCE_TEXT_SENIOR, x) or 4 <= y < 7:
        return "Senior"
    if has(vocab.EXPERIENCE_TEXT_JUNIOR, x) or (0 < y <= 2 and "junior" in x):
        return "Junior"
    return "Regular"
