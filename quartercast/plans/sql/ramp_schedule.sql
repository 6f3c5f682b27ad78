-- uses: open_deal_rows, fiscal_months
WITH grid AS (
  SELECT deal_id, month_start, month_end, fq, cutoff, coalesce(monthly_amount, 0) AS amount,
         make_date(year(onboarding_date), month(onboarding_date), 15) AS foot,
         make_date(year(live_date), month(live_date), 15) AS top,
         live_date - onboarding_date AS days,
         (month_start BETWEEN onboarding_date AND live_date) IS TRUE AS is_onboarding
  FROM open_deal_rows, fiscal_months, (SELECT max(usage_date) AS cutoff FROM usage_daily)
), levels AS (
  -- Rounds in whole cents, because a decimal quotient is a double here.
  SELECT *, list_transform([month_end, cutoff], lambda x:
    CASE WHEN x < foot THEN 0 WHEN x > top THEN amount
         ELSE (sign(amount) * sign(days)
               * ((abs(amount * 200)::HUGEINT * (x - foot) + 100 * abs(days))
                  // nullif(200 * abs(days), 0)))::DECIMAL(18, 2) END) AS level
  FROM grid
)
SELECT deal_id, month_start, fq, level[1] AS ramp, level[2] AS baseline,
       if(month_end < cutoff OR month_end < foot, 0, ramp - baseline) AS remaining,
       if(cutoff > month_start, ramp - remaining, 0) AS realised,
       (cutoff - foot)::INT AS days_ramped, is_onboarding
FROM levels
