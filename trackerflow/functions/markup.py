"""Wiki markup to Markdown.

A text is read once, line by line.  Fenced blocks (code, noformat, quote,
panel) run from their opening line to their closing one; every other line is a
heading, a list item, a table row, a rule or plain text.  Inside a line one
scan finds marks from left to right: a closing mark pairs with the latest open
mark of its kind, and a mark that finds no partner stays as it is typed.  Both
scans take time in proportion to the text.
"""

from __future__ import annotations

import re

# emphasis mark -> what stands before and after the text in Markdown
EMPHASIS = {
    "*": ("**", "**"), "_": ("*", "*"), "-": ("~~", "~~"), "+": ("<ins>", "</ins>"),
    "^": ("<sup>", "</sup>"), "~": ("<sub>", "</sub>"), "??": ("<cite>", "</cite>"),
}
FENCE = re.compile(r"\s*\{(code|noformat|quote|panel)(?::([^{}]*))?\}\s*\Z")
HEADING = re.compile(r"\s*h([1-6])\.\s+")
ITEM = re.compile(r"\s*([*#]+|-)\s+(?=\S)")
RULE = re.compile(r"\s*-{4,}\s*\Z")


class MarkupConverter:
    """Converts texts of one source tracker; issue references become ``#<number>``.

    ``browse_url`` is what comes before the number in an issue's address.
    """

    def __init__(self, key_prefix: str, browse_url: str, language: str):
        self.language = language
        issue = re.escape(key_prefix)
        self.marks = re.compile(
            r"\{\{(?P<mono>[^{}\n]+)\}\}"
            r"|\[~(?P<user>[^\]\[\s]+)\]"
            r"|\[(?:(?P<label>[^\]\[|\n]*)\|)?(?P<url>(?:https?|ftp|mailto|file):[^\]\[|\s]+)(?:\|[^\]\[\n]*)?\]"
            r"|!(?P<image>[^\s!|]+\.(?:png|jpe?g|gif|svg|bmp))(?:\|[^!\n]*)?!"
            r"|\{color(?::[^{}\n]*)?\}"
            rf"|{re.escape(browse_url)}(?P<page>[0-9]+)(?![0-9])"
            r"|(?P<plain>(?:https?|ftp)://[^\s\]|]+)"
            rf"|(?<![^\W_])(?<!-){issue}(?P<issue>[0-9]+)(?![0-9])"
            r"|\\(?P<escaped>[*_+^~{}\[\]!|-])"
            r"|(?P<emphasis>\?\?|[*_+^~-])")

    def convert(self, text: str | None, logins: dict[str, str] | None = None) -> str | None:
        """The Markdown of ``text``; ``logins`` maps mentioned names to target logins."""
        if text is None:
            return None
        lines = text.removesuffix("\n").split("\n")
        fences = self._fences(lines)
        out, at, table = [], 0, False
        while at < len(lines):
            if at in fences:
                out += self._block(lines, at, fences[at], logins)
                at, table = fences[at] + 1, False
                continue
            line = lines[at].removesuffix("\r")
            end = lines[at][len(line):]
            row = line.strip()
            if row.startswith("|") and row.endswith("|") and len(row) > 2:
                out += [r + end for r in self._row(row, logins, first=not table)]
                table = True
            else:
                out.append(self._line(line, logins) + end)
                table = False
            at += 1
        return "\n".join(out)

    @staticmethod
    def _fences(lines: list[str]) -> dict[int, int]:
        """First and last line of each fenced block; an opening line without a closing one is plain text."""
        following: dict[str, list[int]] = {}
        for at, line in enumerate(lines):
            if fence := FENCE.match(line):
                following.setdefault(fence[1], []).append(at)
        pairs, free = {}, 0
        places = {name: iter(found) for name, found in following.items()}
        for start, name in sorted((at, name) for name, found in following.items() for at in found):
            if start < free:
                continue
            end = next((at for at in places[name] if at > start), None)
            if end is not None:
                pairs[start], free = end, end + 1
        return pairs

    def _block(self, lines: list[str], start: int, end: int, logins) -> list[str]:
        name, options = FENCE.match(lines[start]).groups()
        body = lines[start + 1:end]
        if name in ("quote", "panel"):
            title = re.search(r"title=([^|]*)", options or "")
            head = [f"> **{title[1].strip()}**", ">"] if title else []
            return head + [("> " + self._line(line, logins)).rstrip() for line in body]
        language = ""
        if name == "code":
            language = next((o for o in (options or "").split("|") if o and "=" not in o), self.language)
        longest = max((len(run) for line in body for run in re.findall("`+", line)), default=0)
        fence = "`" * max(3, longest + 1)
        return [fence + language, *body, fence]

    def _row(self, row: str, logins, first: bool) -> list[str]:
        """A table row; the first one is the header that Markdown asks for."""
        cells = [self._inline(cell.strip(), logins) for cell in re.split(r"(?<!\|)\|{1,2}(?![^\[\]|]*\])", row)[1:-1]]
        made = ["| " + " | ".join(cells) + " |"]
        return made + ["|" + " --- |" * len(cells)] if first else made

    def _line(self, line: str, logins) -> str:
        if heading := HEADING.match(line):
            return "#" * int(heading[1]) + " " + self._inline(line[heading.end():], logins)
        if RULE.match(line):
            return "---"
        if item := ITEM.match(line):
            bullets = item[1]
            return "  " * (len(bullets) - 1) + ("1. " if bullets[-1] == "#" else "- ") + self._inline(line[item.end():], logins)
        return self._inline(line, logins)

    def _inline(self, line: str, logins) -> str:
        out, waiting, last = [], {}, 0
        for mark in self.marks.finditer(line):
            out.append(line[last:mark.start()])
            last = mark.end()
            kind = mark.lastgroup
            if kind == "emphasis":
                self._emphasis(line, mark, out, waiting)
            elif kind == "mono":
                out.append(f"`{mark['mono']}`")
            elif kind == "user":
                login = (logins or {}).get(mark["user"])
                out.append(f"@{login}" if login else mark[0])
            elif kind == "url":
                label = self._inline(mark["label"], logins) if mark["label"] else ""
                out.append(f"[{label}]({mark['url']})" if label else f"<{mark['url']}>")
            elif kind == "image":
                out.append(f"![{mark['image'].rsplit('/', 1)[-1]}]({mark['image']})")
            elif kind in ("page", "issue"):
                out.append("#" + mark[kind])
            elif kind in ("plain", "escaped"):
                out.append(mark[0])
            # what is left is a colour, which Markdown lacks
        return "".join(out) + line[last:]

    @staticmethod
    def _emphasis(line: str, mark: re.Match, out: list[str], waiting: dict[str, int]) -> None:
        """Close the open mark of the same kind, or open one where a word begins."""
        sign, before, after = mark[0], line[max(0, mark.start() - 1):mark.start()], line[mark.end():mark.end() + 1]
        if sign in waiting and before and not before.isspace() and not after.isalnum():
            opened = waiting.pop(sign)
            for other in [s for s, at in waiting.items() if at > opened]:
                del waiting[other]  # a mark opened inside doesn't reach outside
            out[opened], closing = EMPHASIS[sign]
            out.append(closing)
            return
        if not before.isalnum() and after and not after.isspace() and after != sign[0]:
            waiting[sign] = len(out)
        out.append(sign)
