"""Convert rule patterns for use with Spark's regex functions.

Rules use ASCII semantics for both case-insensitive matching and word boundaries. Word boundary
behavior varies by JVM version, so boundaries are rewritten as explicit lookarounds.
"""

import re

_ASCII_BOUNDARIES = {
    r"\b": r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
}
# Matches quoted sections, escapes and character classes, where normal regex syntax does not apply.
_LITERALS = re.compile(r"\\Q.*?\\E|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]", re.DOTALL)
# Matches a pattern prefix that requires a leading word character: a word or alternation of words.
_WORD = r"\w(?![?*{])(?:\\[^Q]|[^()|\\\[])*"
_WORD_START = re.compile(rf"(?:\w|\(\?:{_WORD}(?:\|{_WORD})*\))(?![?*{{])", re.ASCII)
# Matches a non-greedy prefix followed by a numeric capture group such as (\d+(?:\.\d+)?).
_SKIP_TO_NUMBER = re.compile(
    r"(?:\.|\[(?:\\.|[^\]\[\\])+\])\*\?"
    r"(?=\(\\d\+(?:\(\?:\\\.\\d\+\)\?)?(?::\\d\+)?\)(?![?*{])(?!.*\\[1-9k]))"
)
_GROUP_OPENING = re.compile(r"\((?!\?)|\(\?<\w")


def to_search_pattern(pattern: str) -> str:
    """Convert a rule pattern to a case-insensitive regex that matches anywhere in a string."""
    return "(?i)" + _with_ascii_boundaries(pattern)


def to_fullmatch_pattern(pattern: str) -> str:
    """Anchor a rule pattern to match the entire string, including any trailing newline."""
    if lazy_prefix := _SKIP_TO_NUMBER.match(pattern):
        # A number that fails to match at its first digit also fails at later ones. Skipping those
        # positions gives the same result and keeps matching linear on long digit sequences.
        pattern = rf"{lazy_prefix[0]}(?<!\d){pattern[lazy_prefix.end():]}"
    return rf"(?i)\A(?:{_with_ascii_boundaries(pattern)})\z"


def group_count(pattern: str) -> int:
    """Count the capturing groups in a pattern."""
    return len(_GROUP_OPENING.findall(_LITERALS.sub("_", pattern)))


def character_class(characters: str) -> str:
    """Build a regex character class that matches any of the given literal characters."""
    escaped = "".join(rf"\x{{{ord(character):x}}}" for character in characters)
    return f"[{escaped}]" if characters else "(?!)"


def _with_ascii_boundaries(pattern: str) -> str:
    def replace_boundary(token: re.Match) -> str:
        # A leading boundary is tested at every input position, so use the cheaper lookbehind.
        if token[0] == r"\b" and _WORD_START.match(pattern, token.end()):
            return r"(?<!\w)"
        return _ASCII_BOUNDARIES.get(token[0], token[0])

    return _LITERALS.sub(replace_boundary, pattern)
