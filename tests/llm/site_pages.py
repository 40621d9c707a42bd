"""Synthetic HTML pages in a variety of site styles, each paired with its expected main text.

The pages are handwritten, independently of the generated training pages, to measure how well
extraction generalizes to unseen class names, IDs and layouts.
"""

from __future__ import annotations

TITLE = "Night trains return to the coast"
ONE = "The first sleeper left the capital on Friday, with all of its two hundred berths taken."
SECOND_PARAGRAPH = "Tickets start at forty euros, and the operator plans a second route for next spring."
THIRD_PARAGRAPH = (
    "Critics say that the old carriages are slow, but passengers did not seem to mind."
)
BODY = f"<p>{ONE}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
HEADING = f"<h1>{TITLE}</h1>"
MENU = "".join(
    f"<li><a href='/{n}'>{n}</a></li>" for n in ("World", "Travel", "Money", "Arts")
)
RELATED_LINKS = (
    "<h3>Read next</h3><ul><li><a href='/a'>Ferry fares are going up</a></li></ul>"
)
USER_COMMENT = (
    "<p>We took this train years ago, and I am very glad to see it running again.</p>"
)
LEGAL_NOTICE = "<p>All rights reserved. Use of this site is subject to our terms.</p>"
EXPECTED_TEXT = "\n\n".join([TITLE, ONE, SECOND_PARAGRAPH, THIRD_PARAGRAPH])

_PAGES = {
    "blog": f"<div id='page' class='hfeed site'><header class='site-header'><ul>{MENU}</ul>"
    "</header><div id='primary'><article class='post-71 type-post category-advertising hentry'>"
    f"<header class='entry-header'>{HEADING}</header><div class='entry-content'>{BODY}"
    "<div class='sharedaddy sd-sharing-enabled'><h3>Share this:</h3><a href='/m'>Mail</a></div>"
    f"</div></article><div class='comments-area'><ol><li>{USER_COMMENT}<li>{USER_COMMENT}</ol></div></div>"
    f"<div id='secondary' class='widget-area'>{RELATED_LINKS}</div></div>",
    "grid": f"<div class='navbar navbar-expand-lg'><ul>{MENU}</ul></div><div class='container'>"
    f"<div class='row'><div class='col-md-8'>{HEADING}{BODY}</div><div class='col-md-4'>{RELATED_LINKS}</div>"
    f"</div></div><div class='footer mt-5'>{LEGAL_NOTICE}</div>",
    "utility classes": f"<nav class='flex gap-4'><ul>{MENU}</ul></nav><main class='mx-auto'>"
    f"<div class='prose text-slate-700'>{HEADING}{BODY}</div></main><footer>{LEGAL_NOTICE}</footer>",
    "block and element": f"<div class='c-masthead'><ul>{MENU}</ul></div><div class='c-story'>"
    f"{HEADING}<div class='c-story__body'><p>{ONE}</p><div class='c-ad c-ad--billboard'>Fly south."
    f"</div><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></div><div class='c-story__related'>{RELATED_LINKS}</div></div>",
    "generated names": f"<div id='__app'><div class='css-1x2y3z'><ul>{MENU}</ul></div>"
    f"<div class='css-9q8w7e'>{HEADING}{BODY}</div><div class='css-4r5t6y'><ul>{MENU}</ul></div>",
    "German": f"<div id='kopf'><ul>{MENU}</ul></div><div id='inhalt'>{HEADING}{BODY}</div>"
    f"<div id='randspalte'>{RELATED_LINKS}</div><div id='fuss'><a href='/i'>Impressum</a></div>",
    "French, with remarks": f"<div class='entete'><ul>{MENU}</ul></div><article>{HEADING}{BODY}"
    f"</article><div class='commentaires'>{USER_COMMENT * 3}</div><div class='pied'>{LEGAL_NOTICE}</div>",
    "Spanish, with an advert": f"<nav><ul>{MENU}</ul></nav><article>{HEADING}<p>{ONE}</p>"
    f"<div class='publicidad'>Fly south.</div><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></article>",
    "wiki": f"<div id='content' class='wk-body'>{HEADING}<div class='wk-parser-output'><p>{ONE}</p>"
    f"<p id='Social_impact'>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></div></div><div id='wk-navigation'>"
    f"<h2>Navigation menu</h2><ul>{MENU}</ul></div><div id='footer'>{LEGAL_NOTICE}</div>",
    "manual": f"<div class='docsidebar' role='navigation'><ul>{MENU}</ul></div>"
    f"<div class='document' role='main'><section id='search-and-rescue'>{HEADING}<p>{ONE}</p>"
    f"<section id='cookie-recipes'><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></section></section></div>",
    "old tables": f"<table><tr><td colspan=2><b>Coast Gazette</b><tr><td><ul>{MENU}</ul>"
    f"<td><font face=arial>{HEADING}{BODY}</font></table><center><a href='/'>Home</a></center>",
    "roles only": f"<div role='banner'>Coast Gazette</div><div role='main'>{HEADING}{BODY}</div>"
    f"<div role='complementary'>{USER_COMMENT}</div><div role='contentinfo'>{LEGAL_NOTICE}</div>",
    "components": f"<site-nav><ul>{MENU}</ul></site-nav><news-story>{HEADING}<p>{ONE}</p>"
    f"<amp-ad><div>Fly south.</div></amp-ad><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></news-story>"
    f"<site-footer>{LEGAL_NOTICE}</site-footer>",
    "consent wall": f"<div id='consent-manager-overlay'>{LEGAL_NOTICE * 6}<button>Accept</button></div>"
    f"<div class='layout'><div class='articleBody'>{HEADING}{BODY}</div></div>",
    "teasers": f"<main><article>{HEADING}{BODY}</article><section class='more-stories'>"
    + "<article class='teaser'><h2><a href='/t'>Ferry fares are going up</a></h2></article>"
    * 3
    + "</section></main>",
    "long thread": f"<div class='wrapper with-sidebar'><div class='entry comments-open'>{HEADING}"
    f"{BODY}</div><div id='disqus_thread'>{USER_COMMENT * 30}</div></div>",
}
SITES = {name: (html, EXPECTED_TEXT) for name, html in _PAGES.items()}
