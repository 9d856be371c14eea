"""A synthetic article rendered in common HTML page layouts."""

from tests.llm.corpora import generate_text

_TITLE = "A headline"
_PARAGRAPHS = [generate_text(1, 60), "Yes.", generate_text(2, 45)]
ARTICLE_TEXT = "\n".join([_TITLE, *_PARAGRAPHS])


def _wrap_in_tag(tag: str, texts: list[str]) -> str:
    return "".join(f"<{tag}>{text}</{tag}>" for text in texts)


def layout_pages() -> dict[str, str]:
    """Return HTML pages keyed by layout name. The main text of each is ``ARTICLE_TEXT``."""
    title = f"<h1>{_TITLE}</h1>"
    body = _wrap_in_tag("p", _PARAGRAPHS)
    article = title + body
    boilerplate = generate_text(3, 14)
    menu = f"<ul>{_wrap_in_tag('li', [f'<a href=/{seed}>{generate_text(seed, 2)}</a>' for seed in range(6)])}</ul>"
    replies = [f"<p>{generate_text(seed, 25)}</p>" for seed in range(20, 80)]
    return {
        "roles": f"<div role=navigation>{menu}</div><div role=main>{article}</div><div role=contentinfo>{boilerplate}</div>",
        "named boxes": f"<div id=top>{menu}</div><div class=post>{article}</div><div id=sidebar><p>{boilerplate}</div>",
        "unnamed boxes": f"<div>{boilerplate}</div><div>{menu}</div><div>{article}</div><div><p>{boilerplate}</div>",
        "table": f"<table><tr><td>{menu}<td>{article}<td>{boilerplate}<tr><td>{boilerplate}</table>",
        "boxes for paragraphs": f"<div>{menu}</div><div>{title}{_wrap_in_tag('div', _PARAGRAPHS)}</div><div>{boilerplate}</div>",
        "headline apart": f"<div>{menu}</div><div><div>{title}</div><div>{body}</div></div><div>{boilerplate}</div>",
        "one form": f"<form><div>{menu}</div><div id=content>{article}</div><div id=footer>{boilerplate}</div></form>",
        "header in main": f"<header>{menu}</header><main><header>{title}</header>{body}</main>",
        "header in post": f"<nav>{menu}</nav><div class=post><div class=post-header>{title}</div>{body}</div>",
        "site name as headline": f"<header><h1>Site</h1>{menu}</header><div class=entry>{article}</div>",
        "long discussion": f"<div class=post>{article}</div><div id=comments>{_wrap_in_tag('div', replies)}</div>",
        "replies as articles": f"<div class=post>{article}</div><div id=comments>{_wrap_in_tag('article', replies)}</div>",
        "titled discussion": f"<article>{article}</article><div id=comments><h1>Replies</h1>"
        f"{_wrap_in_tag('article', replies[:3])}</div>",
        "nested replies": f"<article>{article}<section>{_wrap_in_tag('article', replies[:3])}</section></article>",
        "unnamed replies": f"<div>{menu}</div><div>{article}</div><div>{_wrap_in_tag('div', replies[:3])}</div>",
        "teasers": f"<article>{article}</article><div><article><h3><a href=/b>More</a></h3><p>{boilerplate}</article></div>",
        "tagged article": f"<main><article class='post tag-social'>{article}</article><div>{boilerplate}</div></main>",
        "wrapper named as clutter": f"<header><h1>Site</h1></header><div class=sidebar-layout><div>{article}</div>"
        f"<aside>{boilerplate * 3}</aside></div>",
        "open menu link": f"<nav><a href=/>Home</nav><div>{article}</div><footer>{boilerplate}",
        "no wrapper": f"<nav>{menu}</nav>{article}<footer>{boilerplate}</footer>",
    }


def pages_with_misleading_names() -> dict[str, tuple[str, str]]:
    """Return (HTML, expected text) cases where an ID or class makes content look like boilerplate, or vice versa."""
    title = f"<h1>{_TITLE}</h1>"
    body = _wrap_in_tag("p", _PARAGRAPHS)
    section_text = generate_text(4, 50)
    ad_text = generate_text(5, 12)
    replies = [generate_text(seed, 25) for seed in range(6, 9)]
    links = _wrap_in_tag(
        "li", [f"<a href=/{seed}>{generate_text(seed, 6)}</a>" for seed in range(3)]
    )
    sections = {
        "Discussion": f"<section id=discussion><h2>Discussion</h2><p>{section_text}</section>",
        "Related work": f"<section id=related-work><h2>Related work</h2><p>{section_text}</section>",
        "Social history": f"<div id=social-history><h2>Social history</h2><p>{section_text}</div>",
        "Market share": f"<h2 id=market-share>Market share</h2><p>{section_text}",
        "Cookies": f"<h3 id=cookies>Cookies</h3><p>{section_text}",
    }
    body_variants = {
        "long form": f"<div class=long-form>{body}</div>",
        "free of adverts": f"<div class='article-body ad-free'>{body}</div>",
        "list of comments": f"{body}<ol class=commentlist>{_wrap_in_tag('li', replies)}</ol>",
        "hosted comments": f"{body}<div id=disqus_thread>{_wrap_in_tag('p', replies)}</div>",
        "advert in a paragraph": body.replace(
            "Yes.", f"Yes. <span class=ad>{ad_text}</span>"
        ),
        "advert slot": body.replace(
            "<p>Yes.", f"<div class=ad-slot-mid><p>{ad_text}</div><p>Yes."
        ),
        "share buttons": f"<div class=share-buttons>{generate_text(9, 3)}</div>{body}",
        "related links": f"{body}<section id=related-stories><h2>More</h2><ul>{links}</ul></section>",
        "consent layer": f"{body}<div class=cookie-law-info><p>{generate_text(10, 30)}</div>",
    }

    def render_page(content: str) -> str:
        return f"<nav><ul>{links}</ul></nav><article>{title}{content}</article><footer>{ad_text}</footer>"

    section_cases = {
        name: (render_page(body + section), f"{ARTICLE_TEXT}\n{name}\n{section_text}")
        for name, section in sections.items()
    }
    return section_cases | {
        name: (render_page(content), ARTICLE_TEXT)
        for name, content in body_variants.items()
    }


def site_templates(seed: int) -> list[tuple[str, str]]:
    """Return (HTML, expected text) pairs modelled on common CMS templates. These were held out from feature design."""
    title, heading, *paragraphs = (
        generate_text(100 * seed + i, n_words)
        for i, n_words in enumerate((6, 3, 70, 35, 55))
    )
    p1, p2, p3 = (f"<p>{text}</p>" for text in paragraphs)
    h1 = f"<h1>{title}</h1>"
    h2 = f"<h2>{heading}</h2>"
    boilerplate = generate_text(-seed, 16)
    links = f"<ul>{_wrap_in_tag('li', [f'<a href=/{i}>{generate_text(seed + i, 3)}</a>' for i in range(5)])}</ul>"
    reply = f"<li><div class=comment-author>{generate_text(seed, 2)}</div><div class=comment-text><p>{boilerplate}</div></li>"
    templates = [
        f"<div id=masthead>{links}</div><main><article><header>{h1}</header><div class=entry-content>{p1}{p2}{h2}"
        f"{p3}<div class=sd-social-icons>{links}</div></div></article>"
        f"<ol class=comment-thread>{reply * 4}</ol></main>",
        f"<div class=wy-menu-vertical>{links}</div><div role=main><section id=forms-and-dialog>{h1}{p1}{p2}"
        f"<section id=modal-windows>{h2}{p3}</section></section></div><footer>{boilerplate}</footer>",
        f"<header>{links}</header><article>{h1}<div class=share-tools>{links}</div>"
        f"<div class='paywall ads-enabled'>{p1}<div class=dfp-ad-unit>{boilerplate}</div>{p2}{h2}{p3}</div></article>",
        f"<div id=content>{h1}<div id=bodyContent>{p1}{p2}<h2 id=Social_life>{heading}</h2>{p3}</div></div>"
        f"<div id=mw-navigation>{links}</div>",
        f"<div class=topMenuBar>{links}</div><div class=story>{h1}{p1}<div class=inlinePromoCard><p>{boilerplate}</div>{p2}"
        f"{h2}{p3}</div><div class=legal-notice-text>{boilerplate}</div>",
        f"<nav>{links}</nav><article>{h1}<section class=abstract>{p1}</section><section class=results>{p2}</section>"
        f"<section class='sec general-discussion'>{h2}{p3}</section></article>",
    ]
    return [
        (html, "\n".join([title, *paragraphs[:2], heading, paragraphs[2]]))
        for html in templates
    ]
