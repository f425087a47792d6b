"""Main text of web pages by minimum-cut labelling of their blocks.

Every block of text is a vertex between two terminals. What speaks for main
text or for boilerplate in the block itself gives the terminal capacities;
neighbours on the page and blocks under the same element are joined by
smoothness edges. The minimum cut is the cheapest labelling.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose content is never text of the page.
_RAW = "script|style|noscript|template|textarea|select|svg|math|iframe|object|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)\b[^>]*/>|<({_RAW})\b[^>]*>.*?(?:</\1\b[^>]*(?:>|\Z)|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?>"[^"]*"|'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

# Elements that run on within a block; all others begin a new one.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_OUTSIDE = set("nav footer aside header menu dialog button".split())
_INSIDE = set("article main".split())
# Words in class, id and role names of parts beside the main text.
_BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|header|masthead|menu|modal|"
    r"nav\w*|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names that hold such a word but belong to the main text: a layout with or without a part, the head of an article.
_LAYOUT = re.compile(r"\b(?:has|with|no|without)[_-][\w-]+|\b(?:entry|post|article|story|content)[_-](?:header|banner|masthead)\b", re.IGNORECASE)
# Names of what readers wrote, which is often marked up as articles.
_REMARKS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?:$|[\s_-])", re.IGNORECASE)
# Entries of lists and tables, and what holds them.
_ENTRIES = set("li dt dd td th caption".split())
_LISTS = set("ul ol dl table".split())

ADJACENT, SAME_PARENT = 0.6, 0.6
# What speaks against a list or table of short entries as a whole: more than one edge, less than two.
_SHORT_LIST = 0.8
# What speaks against text in elements for parts beside the main text, and in elements only named like one.
_FIRM, _NAMED_BESIDE = 50.0, 6.0


class _Element:
    """An open element: whether it lies beside or within the main text, and whether its name or form only hints at the former."""

    __slots__ = ("name", "parent", "beside", "inside", "hint", "remarks", "link")

    def __init__(self, name: str, attributes: str, parent: _Element | None):
        within = parent is not None and parent.inside
        named = " ".join(filter(None, (x for m in _NAMED.findall(attributes) for x in m))) if attributes else ""
        self.name = name
        self.parent = parent
        self.beside = name in _OUTSIDE and not (name == "header" and within) or (parent is not None and parent.beside)
        self.inside = within or name in _INSIDE
        self.hint = name == "form" or bool(named and name != "body" and _BESIDE.search(_LAYOUT.sub(" ", named)))
        self.remarks = self.hint and bool(_REMARKS.search(_LAYOUT.sub(" ", named)))
        self.link = name == "a" or (parent is not None and parent.link and name in _INLINE)


def page_blocks(page: str) -> list[tuple[str, _Element, int]]:
    """Blocks of text in page order: text, enclosing element, characters in links."""
    root = _Element("body", "", None)
    stack, blocks = [root], []
    words: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            holder = next(e for e in reversed(stack) if e.name not in _INLINE)
            blocks.append((text, holder, linked))
        words.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            words.append(page[at : token.start()])
            linked += (token.start() - at) * stack[-1].link
        at = token.end()
        name = (token[3] or "").lower()
        if not name or name == "br":
            words.append(" " * (name == "br"))
            continue
        if name not in _INLINE:
            close()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                del stack[depth:]
        elif name not in _VOID and not token[4].endswith("/"):
            if name in ("p", "li") and stack[-1].name == name:
                stack.pop()
            stack.append(_Element(name, token[4], stack[-1]))
    words.append(page[at:])
    close()
    return blocks


def _standings(blocks: list[tuple[str, _Element, int]]) -> dict[_Element | None, tuple[_Element | None, bool]]:
    """For the elements around blocks: the outermost one with a hint, and whether an article or main part lies within all hints.

    An article among readers' comments is one of them and doesn't count.
    """
    known: dict[_Element | None, tuple[_Element | None, bool]] = {None: (None, False)}
    remarks: dict[_Element | None, bool] = {None: False}
    for _, element, _ in blocks:
        path = []
        while element not in known:
            path.append(element)
            element = element.parent
        for e in reversed(path):
            outermost, inside = known[e.parent]
            remarks[e] = remarks[e.parent] or (e.hint and e.remarks)
            known[e] = (outermost or (e if e.hint else None), not e.hint and not remarks[e] and (inside or e.name in _INSIDE))
    return known


def _drop_hints_of_wrappers(blocks: list[tuple[str, _Element, int]]) -> dict[_Element | None, tuple[_Element | None, bool]]:
    """Standings once no element counts as beside the main text that holds nearly all there is."""
    while True:
        known = _standings(blocks)
        sizes: dict[_Element | None, int] = {None: 0}
        article = False
        for text, holder, linked in blocks:
            if not holder.beside:
                outermost, inside = known[holder]
                sizes[outermost] = sizes.get(outermost, 0) + max(len(text) - linked, 0)
                article |= inside and outermost is None
        largest, total = max(sizes, key=sizes.__getitem__), sum(sizes.values())
        if largest is None or article or sizes[None] * 10 >= total or sizes[largest] * 2 <= total:
            return known
        largest.hint = False


def _list_around(holder: _Element) -> _Element | None:
    """The list or table that a block is an entry of."""
    element = holder if holder.name in _ENTRIES else None
    while element is not None and element.name not in _LISTS:
        element = element.parent
    return element


def _evidence(text: str, holder: _Element, linked: int, hinted: bool, inside: bool, entries: int) -> float:
    """Cost of calling the block boilerplate less the cost of calling it main text.

    ``entries`` is the number of blocks in the list or table around it, 0 if there is none.
    """
    if holder.beside:
        return -_FIRM
    words = text.count(" ") + 1
    score = 0.15 * min(words, 20) - 1.2
    if entries:
        score = max(score, -_SHORT_LIST / entries)
    score += 3.0 * inside - _NAMED_BESIDE * hinted
    score += 0.5 * (text[-1] in ".!?\"'”»…:") + 0.8 * (holder.name in ("p", "h1", "h2", "h3", "blockquote", "pre"))
    return score - 4.0 * min(1.0, linked / max(len(text), 1))


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Side of each vertex in the cheapest cut; positive evidence draws to True.

    A vertex whose evidence outweighs all its edges is settled at once and
    becomes evidence for its neighbours. Maximum flow decides the rest.
    """
    pull = list(evidence)
    around: list[dict[int, float]] = [{} for _ in pull]
    for a, b, capacity in edges:
        around[a][b] = around[a].get(b, 0.0) + capacity
        around[b][a] = around[b].get(a, 0.0) + capacity
    side: list[bool | None] = [None] * len(pull)
    waiting = deque(range(len(pull)))
    while waiting:
        v = waiting.popleft()
        if side[v] is None and abs(pull[v]) >= sum(around[v].values()):
            side[v] = pull[v] > 0
            for u, capacity in around[v].items():
                pull[u] += capacity if side[v] else -capacity
                del around[u][v]
                waiting.append(u)
            around[v] = {}
    open_ = [v for v, s in enumerate(side) if s is None]
    for v in open_:
        while pull[v] > 0:
            came, queue, end = {v: v}, deque([v]), None
            while queue and end is None:
                x = queue.popleft()
                for u, capacity in around[x].items():
                    if capacity > 1e-9 and u not in came:
                        came[u] = x
                        if pull[u] < 0:
                            end = u
                            break
                        queue.append(u)
            if end is None:
                break
            path = [end]
            while path[-1] != v:
                path.append(came[path[-1]])
            flow = min(pull[v], -pull[end], *(around[b][a] for a, b in zip(path[:-1], path[1:], strict=True)))
            for a, b in zip(path[:-1], path[1:], strict=True):
                around[b][a] -= flow
                around[a][b] += flow
            pull[v] = pull[v] - flow if pull[v] - flow > 1e-9 else 0.0
            pull[end] = pull[end] + flow if pull[end] + flow < -1e-9 else 0.0
    reached = deque(v for v in open_ if pull[v] > 0)
    for v in reached:
        side[v] = True
    while reached:
        for u, capacity in around[reached.popleft()].items():
            if capacity > 1e-9 and side[u] is None:
                side[u] = True
                reached.append(u)
    return [bool(s) for s in side]


def main_text(page: str | None) -> str:
    """The main text of one page, one line for each block; empty if there is none."""
    blocks = page_blocks(page or "")
    edges, last = [], {}
    for i, (_, holder, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if holder in last and last[holder] < i - 1:
            edges.append((last[holder], i, SAME_PARENT))
        last[holder] = i
    known = _drop_hints_of_wrappers(blocks)
    lists = [_list_around(holder) for _, holder, _ in blocks]
    entries = Counter(x for x in lists if x is not None)
    evidence = [_evidence(*b, known[b[1]][0] is not None, known[b[1]][1], entries[x]) for b, x in zip(blocks, lists, strict=True)]
    sides = minimum_cut(evidence, edges)
    return "\n".join(b[0] for b, kept in zip(blocks, sides, strict=True) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; a null page has empty text.

    White space within a block, character references decoded, becomes one
    space. Nothing is cut off, however long the page. Repeated rows give the same
    text each, and an empty table gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    pages = pages.select("page_id", "url", "html")
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
