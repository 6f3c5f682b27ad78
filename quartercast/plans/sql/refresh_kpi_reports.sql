-- uses: scoped_usage, product_adoption, product_deal_outlook, quarter_end_run_rate
-- uses: feature_adoption, migration_deal_value, evaluation_velocity, go_live_velocity
-- uses: blocker_register
SELECT report, row_count, coalesce(total, 0) AS control_total
FROM (SELECT 'scoped_usage' AS report, count(*) AS row_count, sum(t7d)::DOUBLE AS total
        FROM scoped_usage
      UNION ALL SELECT 'product_adoption', count(*), sum(t28d) FROM product_adoption
      UNION ALL SELECT 'product_deal_outlook', count(*), sum(warehouse_weighted)
        FROM product_deal_outlook
      UNION ALL SELECT 'quarter_end_run_rate', count(*), sum(t28d) FROM quarter_end_run_rate
      UNION ALL SELECT 'feature_adoption', count(*), sum(users_gain) FROM feature_adoption
      UNION ALL SELECT 'migration_deal_value', count(*), sum(migration_amount)
        FROM migration_deal_value
      UNION ALL SELECT 'evaluation_velocity', count(*), sum(days_sum) FROM evaluation_velocity
      UNION ALL SELECT 'go_live_velocity', count(*), sum(days_sum) FROM go_live_velocity
      UNION ALL SELECT 'blocker_register', count(*), sum(blocked_amount) FROM blocker_register)
