-- uses: refresh_reference_data, quarter_status, seller_roster, account_territory
-- uses: architect_seller_map, blocker_summary, deal_movement, approval_summary
-- uses: refresh_enriched_deals, incremental_ramp, account_ramp, refresh_ramp_projections
-- uses: seller_run_rate, account_run_rate, refresh_org_forecast, refresh_account_forecast
-- uses: forecast_variance, forecast_labels, refresh_deal_board, refresh_kpi_reports
SELECT report, row_count FROM refresh_kpi_reports
UNION ALL SELECT 'refresh_reference_data', count(*) FROM refresh_reference_data
UNION ALL SELECT 'quarter_status', count(*) FROM quarter_status
UNION ALL SELECT 'seller_roster', count(*) FROM seller_roster
UNION ALL SELECT 'account_territory', count(*) FROM account_territory
UNION ALL SELECT 'architect_seller_map', count(*) FROM architect_seller_map
UNION ALL SELECT 'blocker_summary', count(*) FROM blocker_summary
UNION ALL SELECT 'deal_movement', count(*) FROM deal_movement
UNION ALL SELECT 'approval_summary', count(*) FROM approval_summary
UNION ALL SELECT 'refresh_enriched_deals', count(*) FROM refresh_enriched_deals
UNION ALL SELECT 'incremental_ramp', count(*) FROM incremental_ramp
UNION ALL SELECT 'account_ramp', count(*) FROM account_ramp
UNION ALL SELECT 'refresh_ramp_projections', count(*) FROM refresh_ramp_projections
UNION ALL SELECT 'seller_run_rate', count(*) FROM seller_run_rate
UNION ALL SELECT 'account_run_rate', count(*) FROM account_run_rate
UNION ALL SELECT 'refresh_org_forecast', count(*) FROM refresh_org_forecast
UNION ALL SELECT 'refresh_account_forecast', count(*) FROM refresh_account_forecast
UNION ALL SELECT 'forecast_variance', count(*) FROM forecast_variance
UNION ALL SELECT 'forecast_labels', count(*) FROM forecast_labels
UNION ALL SELECT 'refresh_deal_board', count(*) FROM refresh_deal_board
