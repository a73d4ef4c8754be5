-- uses: dashboard_refresh
SELECT * FROM dashboard_refresh
