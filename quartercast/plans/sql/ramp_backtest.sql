-- uses: current_usage
WITH tested AS (
  SELECT deal_id, account_id, stage, coalesce(monthly_amount, 0) AS amount,
         onboarding_date AS first_day, least(live_date, cutoff) AS final_day,
         make_date(year(onboarding_date), month(onboarding_date), 15) AS foot,
         make_date(year(live_date), month(live_date), 15) AS top,
         live_date - onboarding_date AS days, greatest(final_day - first_day + 1, 0) AS span_days
  FROM deals, (SELECT min(usage_date) AS earliest, max(usage_date) AS cutoff FROM usage_daily)
  WHERE is_incremental AND account_id IS NOT NULL AND live_date IS NOT NULL
    AND onboarding_date BETWEEN earliest + 28 AND cutoff
), planned AS (
  -- Levels are rounded in whole cents. Every month's length divides 377580.
  SELECT deal_id, sum(
    CASE WHEN x < foot THEN 0 WHEN x > top THEN amount
         ELSE (sign(amount) * sign(days)
               * ((abs(amount * 200)::HUGEINT * (x - foot) + 100 * abs(days))
                  // nullif(200 * abs(days), 0)))::DECIMAL(28, 2) END
    * (377580 // day(last_day(x)))::INT) AS parts
  FROM (SELECT *, first_day + unnest(range(span_days))::INT AS x FROM tested) GROUP BY ALL
), measured AS (
  SELECT deal_id, count(*) FILTER (usage_date BETWEEN first_day AND final_day) AS usage_days,
         coalesce(sum(used.amount) FILTER (usage_date BETWEEN first_day AND final_day), 0) AS actual,
         coalesce(sum(used.amount) FILTER (first_day - usage_date BETWEEN 1 AND 28), 0) AS base
  FROM tested LEFT JOIN current_usage used USING (account_id) GROUP BY ALL
)
SELECT deal_id, account_id, stage, span_days::INT AS span_days, usage_days, actual,
       base / 28 AS base_rate, (actual * 28 - base * span_days::INT) / 28 AS actual_gain,
       coalesce(parts, 0) / 377580 AS planned_gain,
       (coalesce(parts, 0) - (actual * 28 - base * span_days::INT) * 13485) / 377580 AS gain_error,
       (SELECT count(*) FROM tested other
        WHERE other.account_id = own.account_id AND other.deal_id <> own.deal_id
          AND greatest(own.first_day, other.first_day) <= least(own.final_day, other.final_day))
         AS overlapping_deals
FROM tested own JOIN measured USING (deal_id) LEFT JOIN planned USING (deal_id)
