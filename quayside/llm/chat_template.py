"""Serialize conversation turns to a single string that can be parsed back losslessly, whatever their content."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Mapping

Turn = tuple[str, str]

# Opening and closing turn markers for each role.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# Fallback markers for other roles: before the role name, between the name and the content, and after the content.
NAMED_MARKERS = ("[ROLE]", "[/ROLE]", "[END]")

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


class ChatTemplate:
    """Delimits turns with control tokens, and backslash-escapes any that appear in the content.

    A control token must be a name in angle or square brackets. This ensures that tokens cannot overlap
    or form accidentally at the boundary between content and a marker.
    """

    def __init__(
        self,
        bos_token: str = "<s>",
        markers: Mapping[str, tuple[str, str]] = MARKERS,
        fallback_markers: tuple[str, str, str] = NAMED_MARKERS,
    ):
        control_tokens = {
            bos_token,
            *fallback_markers,
            *(marker for pair in markers.values() for marker in pair),
        }
        if invalid_tokens := [
            token
            for token in control_tokens
            if not re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", token)
        ]:
            raise ValueError(
                f"control strings must be names in angle or square brackets: {sorted(invalid_tokens)}"
            )
        self.begin = bos_token
        self._markers = dict(markers)
        self._named = fallback_markers
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        if len({bos_token, fallback_markers[0], *self._roles}) < len(markers) + 2:
            raise ValueError("each role needs an opening marker of its own")
        self._control = re.compile(
            f"({'|'.join(map(re.escape, sorted(control_tokens)))})"
        )

    def escape(self, text: str) -> str:
        return self._control.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
        )

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def render(
        self, turns: Iterable[Turn], loss_roles: Collection[str], opens: bool
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, content)`` turns. Return the text and the code point spans of content from ``loss_roles``."""
        segments = [self.begin if opens else ""]
        spans, offset = [], len(segments[0])
        for role, content in turns:
            role_prefix, role_suffix, end_marker = self._named
            opening, closing = self._markers.get(role) or (
                role_prefix + self.escape(role) + role_suffix,
                end_marker,
            )
            segments += [opening, self.escape(content), closing]
            start = offset + len(opening)
            if role in loss_roles:
                spans.append((start, start + len(segments[-2])))
            offset = start + len(segments[-2]) + len(closing)
        return "".join(segments), spans

    def parse(self, text: str) -> Iterator[Turn]:
        """Parse text produced by ``render`` back into ``(role, content)`` turns."""
        segments = self._control.split(text.removeprefix(self.begin))
        marker_content_pairs = zip(segments[1::2], segments[2::2])
        for opening, content in marker_content_pairs:
            if opening == self._named[0]:
                yield self.unescape(content), self.unescape(
                    next(marker_content_pairs)[1]
                )
            else:
                yield self._roles[opening], self.unescape(content)
            next(marker_content_pairs)
