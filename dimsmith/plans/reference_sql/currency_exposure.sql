-- Lines, exact balance sums and negative lines per date and currency.
select snap_dt, ccy_id, count(*) as lines,
       sum(cls_bal_fcy)::decimal(38,2) as bal_fcy, sum(cls_bal_lcy)::decimal(38,2) as bal_lcy,
       count(*) filter (where cls_bal_lcy < 0) as neg_lines
from ar_tvr_smy
group by snap_dt, ccy_id
