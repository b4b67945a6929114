"""Labelled example pages for the main-text classifier, drawn from a small grammar of layouts.

The pages are invented.  ``data-main`` marks the parts that hold main text.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

from airshed.llm.html_tree import LABEL

_SYLLABLES = "ka lo mi ter an so ri ne du val en pos tra il ge um".split()


def _sentence(draw: random.Random, least: int, most: int) -> str:
    made = ["".join(draw.choices(_SYLLABLES, k=draw.randint(1, 3))) for _ in range(draw.randint(least, most))]
    return " ".join(made).capitalize() + draw.choice([".", ".", ".", "", "!"])


def _paragraph(draw: random.Random) -> str:
    return " ".join(_sentence(draw, 1, 14) for _ in range(draw.choice([1, 1, 2, 4, 8])))


def _element(draw: random.Random, tag: str, names: str, inside: str) -> str:
    """A side part as its own tag, as a named div, or both."""
    name = draw.choice(names.split())
    return draw.choice([f"<{tag}>{inside}</{tag}>", f'<div class="{name}">{inside}</div>', f'<div id="{name}-box">{inside}</div>',
                        f'<{tag} class="{name}">{inside}</{tag}>'])


def _links(draw: random.Random) -> str:
    made = [f'<a href="/x">{_sentence(draw, 1, 2)}</a>' for _ in range(draw.randint(2, 9))]
    return draw.choice(["<ul>" + "".join(f"<li>{a}</li>" for a in made) + "</ul>", " | ".join(made)])


def _side_parts(draw: random.Random) -> dict[str, str]:
    """One of each kind of part that is not main text."""
    few, more = _sentence(draw, 2, 12), _paragraph(draw)
    comment = "".join(f'<div class="comment"><p>{_paragraph(draw)}</p></div>' for _ in range(draw.randint(1, 4)))
    return {
        "header": _element(draw, "header", "header masthead banner", draw.choice([few, f"<h1>{few}</h1>", f"<p>{few}</p>"])),
        "nav": _element(draw, "nav", "nav menu navbar breadcrumbs", _links(draw)),
        "ad": f'<div class="{draw.choice(["ad", "ads", "advert", "promo", "sponsored"])}">{draw.choice([few, more, f"<p>{more}</p>"])}</div>',
        "notice": f'<div class="{draw.choice(["notice", "cookie-notice", "consent", "alert"])}">{draw.choice([few, f"<p>{more}</p>"])}</div>',
        "aside": _element(draw, "aside", "sidebar related widget", draw.choice([_links(draw), f"<h3>{few}</h3><p>{more}</p>", more])),
        "form": f"<form><p>{few}</p><label>{_sentence(draw, 1, 3)}</label><input></form>",
        "comments": _element(draw, "section", "comments replies", f"<h2>{_sentence(draw, 1, 2)}</h2>{comment}")
        .replace("<section>", '<section class="comments">'),
        "footer": _element(draw, "footer", "footer copyright", draw.choice([f"&copy; {few}", f"<p>{few}</p>{_links(draw)}", more])),
    }


def _article(draw: random.Random, side: dict[str, str]) -> str:
    blocks = [f"<h1 {LABEL}>{_sentence(draw, 1, 12)}</h1>"]
    for _ in range(draw.choice([1, 2, 4, 8, 16])):
        text = _paragraph(draw)
        blocks.append(draw.choice([f"<p {LABEL}>{text}</p>"] * 6 + [
            f"<h2 {LABEL}>{_sentence(draw, 1, 6)}</h2>", f"<p {LABEL}><b>{_sentence(draw, 1, 9)}<br><p {LABEL}>{text}</p>",
            f"<ul {LABEL}><li {LABEL}>{text}</li><li {LABEL}>{_sentence(draw, 1, 9)}</li></ul>", f"<blockquote {LABEL}>{text}</blockquote>",
            f"<pre {LABEL}>{text}</pre>", f"<table {LABEL}><tr><td>{_sentence(draw, 1, 3)}</td><td>{_sentence(draw, 1, 3)}</td></tr></table>",
            f"<div {LABEL}>{text}</div>"]))
    for kind in ("ad", "aside", "form", "notice", "comments"):
        if draw.random() < 0.15:
            blocks.insert(draw.randint(1, len(blocks)), side[kind])
    inside = "".join(blocks)
    return draw.choice([f"<article>{inside}</article>"] * 3 + [
        f"<main>{inside}</main>", f'<div class="content">{inside}</div>', f'<div id="post-body">{inside}</div>',
        f"<main><article>{inside}</article></main>", f"<div>{inside}</div>"])


def example_pages(n: int, seed: int = 3) -> Iterator[str]:
    """``n`` different pages, the same ones for the same seed."""
    draw = random.Random(seed)
    for _ in range(n):
        side, order = _side_parts(draw), ["header", "nav", "notice", "ad"]
        draw.shuffle(order)
        before = [side[k] for k in order if draw.random() < 0.6]
        after = [side[k] for k in ("aside", "form", "comments", "footer") if draw.random() < 0.6]
        page = "".join([*before, _article(draw, side), *after])
        yield f"<html><head><title>x</title></head><body>{draw.choice([page, f'<div class=wrap>{page}</div>'])}</body></html>"
