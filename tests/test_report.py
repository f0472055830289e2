from cropscope.operators import rankings, summaries
from cropscope.operators.cleaning import clean_observations
from cropscope.operators.report import SECTIONS, insights_report
from cropscope.plans import tables


def test_report_lines_agree_with_operators(spark, sample_folder):
    clean = tables.clean_rows(spark, sample_folder).persist()
    rows = insights_report(clean).orderBy("line_no").collect()
    lines = {section: [r["line"].strip() for r in rows if r["section"] == section] for section in SECTIONS}
    assert [own[0] for own in lines.values()] == [f"{n}. {title}" for n, title in SECTIONS.items()]
    overall = summaries.overall_productivity(clean).first()
    crop = rankings.top_crops_by_production(clean).first()
    state = rankings.top_states_by_area(clean).first()
    pair = rankings.top_state_crop_pairs(clean).first()
    season = summaries.season_performance(clean).first()
    change = summaries.endpoint_yield_change(summaries.yearly_trend(clean)).first().asDict()
    spare = [r["Crop"] for r in rankings.underused_crops(clean).collect()]
    assert f"{clean.count():,} reports from" in lines[1][1]
    assert f"1  {crop['Crop']}: {crop['total_production']:,.2f}" in lines[2]
    assert f"1  {state['State']}: {state['total_area']:,.2f}" in lines[3]
    assert lines[4][2].startswith(f"1  {season['Season']}: {season['avg_yield']:,.2f} | ")
    assert any(isinstance(v, float) and f"{v:,.2f} %" in lines[5][3] for v in change.values())
    assert lines[6][2].startswith("1  ") and len(lines[6]) == 12
    assert f"1  {pair['Crop']}, {pair['State']}: {pair['avg_yield']:,.2f}" in lines[7]
    assert f"{overall['avg_yield']:,.2f} tonnes per hectare on average, deviation {overall['std_yield']:,.2f}" in lines[8][1]
    assert [line.split("  ", 1)[1].rsplit(":", 1)[0] for line in lines[9][2:]] == spare
    clean.unpersist()


def test_report_of_no_rows_has_headings_only(unit_reports):
    rows = insights_report(clean_observations(unit_reports.where("false"))).collect()
    assert len(rows) == 18


def test_small_tables_give_sensible_lines(spark):
    from cropscope.operators.report import insights_report

    row = ("North", "N1", "Rice", 2001, "Kharif", 10.0, 11.0, 1.1)
    names = "State string, District string, Crop string, Crop_Year int, Season string, Area double, Production double, Yield double"
    for rows in ([row], [row] * 11, [(*row[:3], None, *row[4:])] * 2):
        lines = insights_report(spark.createDataFrame(rows, names)).collect()
        assert all(r.line and "NaN" not in r.line and "null" not in r.line for r in lines)
        assert sum(r.section == 5 for r in lines) == (1 if rows[0][3] is None else 4)
