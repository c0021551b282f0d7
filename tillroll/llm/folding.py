"""Normalisation of obfuscated spellings used to evade word filters."""

import re
import unicodedata

# Cyrillic, Greek and phonetic homoglyphs for each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒ",
    "c": "сСς",
    "d": "ԁԀ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "нНһҺΗ",
    "i": "іІιΙıİ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏӀ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛԚ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝԜω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Soft hyphen and zero-width characters.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Leetspeak digits and symbols that map to a single letter, followed by those with two interpretations.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "$": "s",
    "!": "i",
}
AMBIGUOUS_SUBSTITUTIONS = ({"1": "i", "@": "a"}, {"1": "l", "@": " "})

_CHAR_REPLACEMENTS = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
} | dict.fromkeys(INVISIBLE_CHARS, "")
_OBFUSCATION_PATTERN = re.compile(f"[{''.join(_CHAR_REPLACEMENTS)}]")
_LEET_PATTERN = re.compile("[0-9@$!]+")
_WORD_PATTERN = re.compile(r"[\w@]+")
_MAX_EDGE_SYMBOLS = 2


def normalise_words(text: str) -> list[str]:
    """Split text into lowercase words, replacing homoglyphs and leetspeak with the letters they represent.

    Accents are preserved because they distinguish words. Numbers not adjacent to a letter are also preserved.
    """
    normalised = _OBFUSCATION_PATTERN.sub(
        lambda found: _CHAR_REPLACEMENTS[found[0]], unicodedata.normalize("NFKC", text)
    )
    return _WORD_PATTERN.findall(
        _LEET_PATTERN.sub(_decode_leet, normalised.lower().replace("_", " "))
    )


def expand_variants(normalised: str) -> list[str]:
    """Return one equal-length variant of the normalised text per interpretation of its ambiguous symbols."""
    if not any(symbol in normalised for symbol in AMBIGUOUS_SUBSTITUTIONS[0]):
        return [normalised]
    return [
        normalised.translate(str.maketrans(substitutions))
        for substitutions in AMBIGUOUS_SUBSTITUTIONS
    ]


def _decode_leet(found: re.Match) -> str:
    text, symbols = found.string, found[0]
    start, end = found.span()
    after_letter = text[start - 1 : start].isalpha()
    before_letter = text[end : end + 1].isalpha()
    if not after_letter:
        symbols = symbols.lstrip("!")
    if not before_letter:
        symbols = symbols.rstrip("!")
    digits = re.sub("[@$!]", " ", symbols)
    exceeds_edge_limit = (
        not (after_letter and before_letter) and digits.count(" ") > _MAX_EDGE_SYMBOLS
    )
    if exceeds_edge_limit or not (after_letter or before_letter):
        return digits
    return "".join(LEET_SUBSTITUTIONS.get(symbol, symbol) for symbol in symbols)
