"""A chat template that prevents marker injection and round-trips losslessly."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker and each ``reserved`` string. ``reserved`` lists the special tokens of
    other templates and tokenizers.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.text_start, self.turn_end)
        if any(len(token) < 2 or "\\" in token for token in markers + self.reserved):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "the first character of a marker may not occur inside any marker"
            )

    def escape(self, text: Column) -> Column:
        """Escape all markers, reserved strings and backslashes in the text."""
        to_escape = (
            self.turn_start,
            self.text_start,
            self.turn_end,
            *self.reserved,
            "\\",
        )
        return F.regexp_replace(
            text, f"(?s)(?={'|'.join(map(re.escape, to_escape))}).", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse ``escape``. Also works on concatenated escaped texts."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parts(self, role: Column, text: Column) -> Column:
        """Format a turn as an array of three strings: header, escaped text and end marker."""
        header = F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )
        return F.array(header, self.escape(text), F.lit(self.turn_end))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into one struct of ``role`` and ``text`` per turn."""
        markers = map(re.escape, (self.turn_start, self.text_start, self.turn_end))
        turn_pattern = F.lit("(?s)" + "(.*?)".join(markers))
        roles, texts = (
            F.transform(
                F.regexp_extract_all(formatted, turn_pattern, group), self.unescape
            )
            for group in (1, 2)
        )
        return F.arrays_zip(roles.alias("role"), texts.alias("text"))
