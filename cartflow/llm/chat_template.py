"""Encode and decode chat turns as tokens, escaping content so it cannot be mistaken for a control string."""

import re
from dataclasses import dataclass

from tokenizers import Tokenizer


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format in which a turn consists of ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each
    control string. Control strings are these three markers and those ``reserved`` by other common templates.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        if any(
            len(control) < 2 or "\\" in control
            for control in self.markers + self.reserved
        ):
            raise ValueError(
                "A control string needs two or more characters, and no backslash among them."
            )

    @property
    def markers(self) -> tuple[str, ...]:
        """The control strings that this template emits."""
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in ``text``."""
        control_pattern = "|".join(map(re.escape, self.markers + self.reserved))
        return re.sub(rf"(?s)\\|(?={control_pattern}).", r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


class ChatCodec:
    """Applies a template using a lossless tokenizer. Markers missing from the vocabulary get the next free token ids."""

    def __init__(self, tokenizer: Tokenizer, template: ChatTemplate):
        self.template = template
        self.tokenizer = tokenizer
        self.tokenizer.add_special_tokens(list(template.markers))
        self.tokenizer.encode_special_tokens = True
        self.turn_start, self.text_start, self.turn_end = map(
            self.tokenizer.token_to_id, template.markers
        )

    def encode_turn(self, role: str, text: str) -> tuple[list[int], range]:
        """Return a turn's token ids and the index range of its text tokens."""
        escaped = map(self.template.escape, (role, text))
        role_ids, text_ids = (
            self.tokenizer.encode(part, add_special_tokens=False).ids
            for part in escaped
        )
        token_ids = [
            self.turn_start,
            *role_ids,
            self.text_start,
            *text_ids,
            self.turn_end,
        ]
        return token_ids, range(len(role_ids) + 2, len(token_ids) - 1)

    def decode(self, token_ids: list[int]) -> str:
        """Decode token ids to formatted text, preserving markers and escapes."""
        return self.tokenizer.decode(token_ids, skip_special_tokens=False)

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one (role, text) pair per turn."""
        turn_pattern = "(?s){}(.*?){}(.*?){}".format(
            *map(re.escape, self.template.markers)
        )
        return [
            tuple(map(self.template.unescape, groups))
            for groups in re.findall(turn_pattern, formatted)
        ]
