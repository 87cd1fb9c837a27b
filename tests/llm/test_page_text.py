"""Class names and quotes that must not cost a page its article. The pages are made up for the test."""

import pytest

from marketlens.llm import page_text


def text(page):
    return "\n".join(line for part in page_text.main_parts(page_text.parse(page)) for line in page_text.lines(part, frozenset()))


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><article><p>Hello</p></article></div>',
    "<div class='no-sidebar'><article>Hello</article></div>",
    '<article class="post comments-open"><p>Hello</p></article>',
    '<article><p class="share-price">Hello</p><div class="ad">Buy</div></article>',
    "<article><p data-x=it's>Hello</p></article>",
    "<article><p title=\"a > b\" class=lead>Hello</p><div id=cookie-notice>We use</div></article>",
    "<article>Hello<div class='wide Share_Widget'>Share</div><section role=complementary>More</section></article>",
])
def test_article_is_kept(page):
    assert text(page) == "Hello"
