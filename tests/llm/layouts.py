"""Pages in the layouts that sites commonly have, each with its article. All of them are made up for the tests."""

import random

from tests.llm.corpora import random_text

# In each template, the article is either `title` and `body`, or `title`, `first` and `second`.
LAYOUTS = {
    "hashed classes": """<div class=x1>{menu}</div><div class=k9>{notice}</div><div class=q2><div class=z7>{title}{body}
        </div><div class=b4>{teasers}</div></div><div class=c3>{comments}</div><div class=f0>{imprint}</div>""",
    "layout table": """<table><tr><td colspan=3>{menu}<tr><td>{menu}<td>{title}{body}<td>{teasers}{advert}
        <tr><td colspan=3>{imprint}</table>""",
    "title above the body": "{menu}<div><div>{title}</div><div>{body}</div></div><div>{comments}</div>{imprint}",
    "comments beside the body": "{menu}<div>{title}<div>{body}</div><div>{comments}</div></div><div>{imprint}</div>",
    "comments within the body": "{menu}<div>{title}{body}<div>{comments}</div></div><div>{imprint}</div>",
    "body in sections": """{menu}<div>{title}<div><div>{first}</div></div>{advert}<div><div>{second}</div></div></div>
        <div>{teasers}</div><div>{imprint}</div>""",
    "long notice": "<div><p>{terms}</p></div>{menu}<div>{title}{body}</div><div>{imprint}</div>",
    "names run together": """<div id=topnav>{notice}</div><article>{title}{first}<div class=adbox>{notice}</div>{second}
        <ol class=commentlist><li>{terms}</ol><div id=disqus_thread>{notice}</div></article>
        <div id=pagefooter>{terms}</div>""",
    "custom elements": """<site-header>{menu}</site-header><cookie-banner><p>{terms}</p></cookie-banner><article>{title}
        {first}<amp-ad>{notice}</amp-ad>{second}<ins class="advert">{notice}</ins></article>""",
    "comments as articles": "{menu}<main><article>{title}{body}</article><section>{posts}</section></main>{imprint}",
    "teasers within main": "{menu}<main><article>{title}{body}</article><div>{teasers}</div><p>{notice}</p></main>",
    "comments within the article": "{menu}<article>{title}{body}<section>{posts}</section></article>{imprint}",
    "site name in a header": "<div><header><h1>Site</h1></header><div>{title}{body}</div></div><p>{imprint}</p>",
    "site name as heading": "<div><h1><a href=/>Site</a></h1>{menu}</div><div>{title}{body}</div><div>{comments}</div>",
}


def render_page(layout: str, seed: int) -> tuple[str, list[str]]:
    """Return a page's HTML and its article lines. Comments and notices are often longer than the article."""
    rng = random.Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return random_text(rng.getrandbits(30), rng.randint(min_words, max_words))

    def render_paragraphs(lines: list[str]) -> str:
        return "".join(f"<p>{line}</p>" for line in lines)

    def render_comment(tag: str) -> str:
        return f"<{tag}><div><a href=/u>{make_text(1, 2)}</a> {make_text(2, 3)}</div><p>{make_text(5, 120)}.</p></{tag}>"

    title = make_text(3, 9)
    body = [f"{make_text(8, 90)}." for _ in range(rng.randint(2, 9))]
    html = LAYOUTS[layout].format(
        title=f"<h1>{title}</h1>",
        body=render_paragraphs(body),
        first=render_paragraphs(body[: len(body) // 2]),
        second=render_paragraphs(body[len(body) // 2 :]),
        menu="<ul>"
        + "".join(f"<li><a href=/{i}>{make_text(1, 2)}</a>" for i in range(5))
        + "</ul>",
        comments=f"<h3>{make_text(1, 2)}</h3>"
        + "".join(render_comment("div") for _ in range(rng.randint(2, 9))),
        posts="".join(render_comment("article") for _ in range(rng.randint(1, 6))),
        teasers="".join(
            f"<div><h4><a href=/t>{make_text(3, 6)}</a></h4><p>{make_text(8, 20)}.</p></div>"
            for _ in range(3)
        ),
        advert=f"<div><a href=//shop.test>{make_text(4, 9)}!</a></div>",
        notice=f"{make_text(8, 25)}.",
        terms=f"{make_text(80, 200)}.",
        imprint=f"&copy; {make_text(3, 10)}.",
    )
    return html, [title, *body]
