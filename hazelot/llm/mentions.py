"""Detect confirmed and candidate personal identifiers in text and extract their context patterns."""

import math
import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

BASE_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

# Texts that do not match this pattern contain no mentions and can be skipped.
MENTION_PREFILTER = "[0-9@]|AKIA"

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}\b")

# Generated keys alternate between letters and digits and have high character entropy.
_SECRET_CANDIDATE = re.compile(r"(?=.{16})[A-Za-z]*+(?:[0-9]++[A-Za-z]*+){3,}+")
_MIN_SECRET_ENTROPY_BITS = 3.3

# A candidate is a word containing a digit or '@', plus any trailing digit groups.
_CANDIDATE_TAIL = re.compile(
    r"[0-9@][\w@+%./-]*+(?:(?<=[0-9])\)? ?\(?[0-9][\w./-]*+)*+"
)
_CANDIDATE_CHARS = 5
_CONTEXT_CHARS = 48
_CONTEXT_WORD = re.compile(r"\w+\W*")
_DIGITS_TO_ZERO = str.maketrans(string.digits, "0" * 10)


def find_base_spans(text: str) -> list[tuple[int, int, str]]:
    """Return (start, end, kind) for every valid email, IP address, card and phone number, in linear time.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is discarded entirely.
    """
    spans = [(start, end, "email") for start, end in _find_email_spans(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans)


def find_mentions(text: str) -> list[dict]:
    """Return base spans, detected secrets and unclassified candidates, which have a null ``kind``.

    Each mention includes its ``value``, a coarse ``shape`` category and its context ``patterns``.
    """
    spans = sorted(
        [
            *find_base_spans(text),
            *((*match.span(), SECRET) for match in _ACCESS_KEY.finditer(text)),
        ]
    )
    starts = [span[0] for span in spans]
    max_ends = list(accumulate((span[1] for span in spans), max, initial=0))
    for start, end in _find_candidate_spans(text):
        if max_ends[bisect_left(starts, end)] <= start:
            spans.append(
                (start, end, SECRET if _is_likely_secret(text[start:end]) else None)
            )
    return [
        {"start": start, "end": end, "kind": kind, **_describe(text, start, end)}
        for start, end, kind in spans
    ]


def _describe(text: str, start: int, end: int) -> dict:
    """Return a mention's value, shape and lexical patterns, such as 'me at _' and 'at _ today'."""
    value = text[start:end]
    shape = (
        "address"
        if "@" in value
        else "code" if any(map(str.isalpha, value)) else "number"
    )
    before = _extract_context_words(
        text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    )
    after = _extract_context_words(text[end : end + _CONTEXT_CHARS].partition("\n")[0])
    contexts = (
        [*before[-1:], "_"],
        [*before[-2:], "_"],
        [*before[-1:], "_", *after[:1]],
        ["_", *after[:2]],
    )
    return {
        "value": value,
        "shape": shape,
        "patterns": sorted({" ".join(words) for words in contexts} - {"_"}),
    }


def _extract_context_words(context: str) -> list[str]:
    return [
        "".join(word.split())
        for word in _CONTEXT_WORD.findall(context.lower().translate(_DIGITS_TO_ZERO))
    ]


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    # Scan backward from each '@' to avoid trying to match the local part at every position.
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    min_start = 0
    for tail in _CANDIDATE_TAIL.finditer(text):
        start = min_start + len(
            text[min_start : tail.start()].rstrip(
                _EMAIL_LOCAL_CHARS + "(" * (")" in tail[0])
            )
        )
        end = tail.start() + len(tail[0].rstrip("./-"))
        min_start = tail.end()
        if end - start >= _CANDIDATE_CHARS:
            yield start, end


def _is_likely_secret(value: str) -> bool:
    probabilities = (count / len(value) for count in Counter(value).values())
    return (
        bool(_SECRET_CANDIDATE.fullmatch(value))
        and -sum(p * math.log2(p) for p in probabilities) >= _MIN_SECRET_ENTROPY_BITS
    )


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    if not 12 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
