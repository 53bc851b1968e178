"""Labelled page layouts that train the main-text model.

Made-up pages.  ``keep`` marks an element whose text is main text and ``drop``
one whose text is not; the elements inside take it over.  ``{line}`` stands
for a short sentence, ``{word}`` for a word, ``{text}`` for paragraphs,
``{links}`` for list items with links and ``{remarks}`` for readers' comments.
"""

MENU = '<nav><ul>{links}</ul></nav>'
LAYOUTS = [
    f'<body>{MENU}<div class="ad">{{line}}</div><article keep><h1>{{line}}</h1>{{text}}</article><footer>{{line}}</footer>',
    f'<body>{MENU}<article keep><h1>{{line}}</h1>{{text}}</article><footer>{{line}} {{line}}</footer>',
    '<body><header><h1>{word}</h1><h2>{word}</h2><p>{line}</p></header><article keep><h2>{line}</h2>{text}</article>'
    '<aside><h2>{word}</h2><p>{line} {line}</p></aside><footer><h4>{word}</h4><p>{line}</p></footer>',
    '<body><header><a href="/">{word}</a>' + MENU + '</header><main keep><h1>{line}</h1>{text}</main>'
    '<aside class="sidebar"><h3>{word}</h3><ul>{links}</ul></aside><footer><p>{line}</p></footer>',
    '<body><div id="header" class="site-header">{word}</div><div class="menu navigation"><ul>{links}</ul></div>'
    '<div id="content" class="post-content" keep><h2>{line}</h2>{text}</div><div class="sidebar widget">{line}</div>'
    '<div id="footer" class="site-footer">{line}</div>',
    '<body><div class="cookie-notice banner"><p>{line}</p><button>{word}</button></div><div class="page">'
    '<article class="entry" keep><h1>{line}</h1>{text}<div class="share social" drop>{links}</div></article>'
    '<section id="comments" class="comments"><h3>{word}</h3>{remarks}</section>'
    '</div>',
    '<body><article keep><header drop><p>{word}</p></header><h1>{line}</h1>{text}<aside class="advert" drop>{line}</aside>{text}'
    '<footer drop>{word}</footer></article><form class="newsletter subscribe"><label>{line}</label><input><button>{word}</button></form>',
    '<body><div class="wrapper"><div class="breadcrumb">{links}</div><div class="story article-body" keep>{text}<ul><li>{line}'
    '<li>{line}</ul><blockquote>{line}</blockquote><table><tr><td>{line}</td></tr></table></div>'
    '<div class="related promo"><h4>{word}</h4><ul>{links}</ul></div></div><div class="copyright">{line}</div>',
    '<body><main keep><section><h2>{line}</h2>{text}</section><section><h2>{line}</h2>{text}</section>'
    '<div class="comments" id="disqus" drop><ol><li>{remarks}<li>{remarks}</ol></div></main><footer>{links}</footer>',
    '<body><div class="popup modal notice"><p>{line}</p></div><div class="ads sponsored">{line}</div><div class="main text" keep>'
    '<p>{line}</p>{text}</div><form><p>{line}</p><select><option>{word}</option></select></form>',
    '<body><div class="top bar">{links}</div><div class="article content" keep>{text}</div><div class="comment list">{remarks}</div>'
    '<div class="cookie consent">{line}</div>',
    '<body><div class="post" keep>{text}</div><div class="comment area">{remarks}</div>{remarks}',
    '<body><div keep>{text}</div>',
    '<body keep><h1>{line}</h1>{text}',
    '<body keep>{text}',
    '<body keep><p>{line}</p>{text}{text}',
    '<body keep><h1>{line}</h1>{text}<div class="footer" drop>{line}</div>',
    '<body><table><tr><td class="nav">{links}</td><td class="content" keep>{text}</td></tr></table><div class="footer">{line}</div>',
    '<body><div class="alert notice" role="alert">{line}</div><nav class="menu">{links}</nav><article keep>{text}</article>'
    '<section class="replies responses"><article class="comment"><p>{line} {line}</p></article><article class="comment reply">'
    '<p>{line}</p></article></section><aside>{line}{line}</aside>',
]

#: Paragraph lengths in sentences; one variant of every layout is made for each.
PARAGRAPHS = [(), (1,), (0, 4), (3, 1, 6, 0, 2), (8, 5, 0, 0, 12, 3, 1, 7)]


def labelled_pages() -> list[str]:
    """Every layout with every choice of paragraphs."""
    line, word = "The river rose again over the old stone bridge.", "Read"
    links = "".join(f'<li><a href="/{i}">{word} {i}</a></li>' for i in range(5))
    remarks = f'<div class="comment">{f"<p>{line} {line}</p>" * 2}</div>' * 2
    pages = []
    for lengths in PARAGRAPHS:
        text = "".join(f"<p>{' '.join([line] * n) or word}</p>" for n in lengths)
        pages += [layout.format(line=line, word=word, links=links, text=text, remarks=remarks) for layout in LAYOUTS]
    return pages
