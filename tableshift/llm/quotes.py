"""Separate a message's original text from ``>``-quoted text at any nesting depth."""

import unicodedata
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import regex
import xxhash

_QUOTE_MARKERS = regex.compile(r"(?: {0,3}>)*")
_CODE_FENCE = regex.compile(r" {0,3}(?:```|~~~)[^`]*$")
_SENTENCE_END = regex.compile(r"[.!?]\s+|[。！？]")
_NON_WORD_CHARS = regex.compile(r"[^\w\s]+")
# Attribution lines added by email clients and forums, in English, French, German and Spanish.
_ATTRIBUTION = regex.compile(
    r"\b(?:wrote|writes|a écrit|schrieb[^:]{0,100}|escribió)\s*:\s*$"
)


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return the quote level and content of each line, dropping quote attribution lines.

    Inside a fenced code block, ``>`` is treated as ordinary text.
    """
    lines = []
    in_code = False
    last_nonblank_idx = None
    for line in text.replace("\r\n", "\n").split("\n"):
        markers = "" if in_code else _QUOTE_MARKERS.match(line)[0]
        level = markers.count(">")
        content = line[len(markers) :]
        if not level and _CODE_FENCE.match(line):
            in_code = not in_code
        if content.strip():
            if last_nonblank_idx is not None and lines[last_nonblank_idx][0] < level:
                if _ATTRIBUTION.search(lines[last_nonblank_idx][1]):
                    del lines[last_nonblank_idx]
            last_nonblank_idx = len(lines)
        lines.append((level, content))
    return lines


def strip_quotes(text: str) -> str:
    """Remove quoted lines from the text. Text without quotes is returned unchanged."""
    lines = parse_quote_levels(text) if ">" in text else []
    if not any(level for level, _ in lines):
        return text
    unquoted_blocks = (
        "\n".join(run).strip("\n") for level, run in _runs(lines) if not level
    )
    return "\n".join(block for block in unquoted_blocks if block.strip())


def extract_passages(text: str) -> list[tuple[int, int, int]]:
    """Return the quote level, hash and length of each distinct normalised line and sentence.

    Normalisation ignores case, punctuation and whitespace differences. Lines match verbatim
    quotes, while sentences match quotes that were truncated or re-wrapped.
    """
    passages = set()
    for level, run in _runs(parse_quote_levels(text)):
        casefolded = unicodedata.normalize("NFKC", "\n".join(run)).casefold()
        for passage in {*casefolded.split("\n"), *_SENTENCE_END.split(casefolded)}:
            if normalised := " ".join(_NON_WORD_CHARS.sub("", passage).split()):
                passages.add(
                    (
                        level,
                        xxhash.xxh64_intdigest(normalised.encode()) >> 1,
                        len(normalised),
                    )
                )
    return sorted(passages)


def _runs(lines: list[tuple[int, str]]) -> Iterator[tuple[int, list[str]]]:
    for level, run in groupby(lines, itemgetter(0)):
        yield level, [line for _, line in run]
