"""Review records and complaints: against SQL on the stored pages, and on pages with difficult markup."""

from __future__ import annotations

import datetime

import pytest
from conftest import compare_with_sql, data_dir, odd_dir

from featureforge.functions.markup import marked_records
from featureforge.plans import reviews as R


@pytest.mark.parametrize("folder", [data_dir(), odd_dir()], ids=["regular", "odd"])
@pytest.mark.parametrize("job,sql", [(R.run_page_review_records, R.PAGE_REVIEW_RECORDS_SQL), (R.run_venue_complaints, R.VENUE_COMPLAINTS_SQL)])
def test_jobs_match_sql(spark, folder, job, sql):
    if folder is None:
        pytest.skip("no table with odd rows")
    compare_with_sql(spark, job, sql, folder)


def test_nested_elements_comments_and_several_classes():
    # Markup made up for this test.
    html = """<div class="venue">Inn <!-- <i class="pos">no</i> --></div>
      <div class="big review"><div class="pos x"><div>a<b>b</b></div>c</div><br class="pos"><p class='tag'>1<p class="tag">2 &lt;p&gt;</div>
      <script>'<div class="review">'</script><div class="Review reviews"><i class="pos">outside</i></div>
      <section class=review><i class="pos neg">both</i></span></section><div class="review"><i class="neg">open"""
    records, outside = marked_records(html, "review", frozenset(["venue", "pos", "neg", "tag"]))
    assert records == [{"pos": ["abc"], "tag": ["1", "2 <p>"]}, {"pos": ["both"], "neg": ["both"]}, {"neg": ["open"]}]
    assert outside == {"venue": ["Inn "], "pos": ["outside"]}


def test_missing_parts(spark):
    # Reviews made up for this test.
    html = """<h1 class=venue>A &amp; B</h1><div class=review></div><div class=review><i class=date>31 Juni 2015</i><i class=score>good</i>
      <i class=neg> No  Negative. </i><i class=pos>...</i><i class=given>1,204 Reviews</i></div>
      <div class=review><i class=date> 2
      May 2014 </i><i class=neg>Bad b&eacute;d</i><i class=tag>x-y</i></div>"""
    day = datetime.date(2016, 5, 1)
    pages = spark.createDataFrame([(1, day, html), (2, day, None), (3, day, ""), (4, None, "<i class=review>")],
                                  "page_id long, fetched_on date, html string")
    found = [tuple(r) for r in R.review_records(pages).orderBy("page_id", "position").collect()]
    empty = (None,) * 5
    assert found == [
        (1, 1, "A B", *empty, "No Negative", 0, "No Positive", 0, [], 0, None),
        (1, 2, "A B", *empty, "No Negative", 0, "", 0, [], 1204, None),
        (1, 3, "A B", None, None, datetime.date(2014, 5, 2), None, None, "Bad b d", 3, "No Positive", 0, ["x y"], 0, True),
        (4, 1, None, *empty, "No Negative", 0, "No Positive", 0, [], 0, None)]
