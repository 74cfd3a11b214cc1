import numpy as np
import pytest

from cardlake.llm import block_labeller, html_blocks


@pytest.mark.parametrize("tag", ["<![foo bar]]>", "<![ x", "<![CDATA[a]]>", "<!x>", "<!", "</", "<a b='", "&#xZZ;", "<!--"])
def test_malformed_tags_end_no_page(tag):
    texts = [b.text for b in html_blocks.blocks_of(f"<p>before</p>{tag}<p>after</p>")]
    assert texts[0] == "before"


def test_blocks_have_decoded_text():
    page = "<body><h1>A &amp; B</h1><p>caf&eacute;\n  and <b>more</b><br>lines</p><script>x</script><ul><li>one<li>two</ul>"
    assert [b.text for b in html_blocks.blocks_of(page)] == ["A & B", "café and more lines", "one", "two"]


def test_a_long_page_shares_no_batch_with_short_ones():
    sizes = [3, 5, 20_000, 4, *[10] * 40]
    batches = list(block_labeller._batches(sorted(range(len(sizes)), key=sizes.__getitem__), sizes))
    assert sorted(np.concatenate(batches)) == list(range(len(sizes))) and [2] in batches
    assert all(len(b) * max(sizes[k] for k in b) <= 4096 for b in batches if len(b) > 1)
