"""Reference SQL (DuckDB dialect) for traffic jobs over stored events.

Each statement reads the tables as views under their own names and states
what the matching job returns; tests compare the two.
"""

# Bot words of the user agent, each counted once.
_BOT_SCORE = """(
  (contains(lower(coalesce(user_agent, '')), 'bot'))::INT
  + (contains(lower(coalesce(user_agent, '')), 'crawler'))::INT
  + (contains(lower(coalesce(user_agent, '')), 'spider'))::INT
  + (contains(lower(coalesce(user_agent, '')), 'headless'))::INT
  + (contains(lower(coalesce(user_agent, '')), 'phantom'))::INT
  + (contains(lower(coalesce(user_agent, '')), 'selenium'))::INT)"""

SCORE_BOTS_SQL = f"""
SELECT id, {_BOT_SCORE}::INTEGER AS bot_score, {_BOT_SCORE} > 0 AS is_bot FROM analytics_events
"""

# Validity under the default policy: SA only, VPN and high-risk blocking on, threshold 50.
RECLASSIFY_STORED_EVENTS_SQL = f"""
WITH r AS (
  SELECT id, valid_for_metrics AS stored, {_BOT_SCORE} > 0 AS is_bot, country_code, is_vpn, is_proxy, is_tor,
         is_hosting, risk_score
  FROM analytics_events)
SELECT id, is_bot,
       (NOT is_bot AND coalesce(country_code = 'SA', false) AND NOT (is_vpn OR is_proxy OR is_tor)
        AND NOT (is_hosting OR risk_score >= 50.0)) AS valid_for_metrics,
       (NOT is_bot AND coalesce(country_code = 'SA', false) AND NOT (is_vpn OR is_proxy OR is_tor)
        AND NOT (is_hosting OR risk_score >= 50.0)) <> stored AS changed
FROM r
"""
