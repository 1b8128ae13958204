-- Per company, insider and security over the scope.
SELECT company_name, insider_name, security_title, count(*) AS holding_count,
       CAST(sum(shares) AS BIGINT) AS total_shares, (CASE WHEN count(price_per_share) = 0 THEN NULL ELSE sign(sum(CAST(round(price_per_share * 1e12) AS HUGEINT))) * CAST((2 * 100 * abs(sum(CAST(round(price_per_share * 1e12) AS HUGEINT))) + (count(price_per_share) * CAST(1000000000000 AS HUGEINT))) // (2 * (count(price_per_share) * CAST(1000000000000 AS HUGEINT))) AS DOUBLE) / 100 END) AS avg_price,
       max(filing_date) AS latest_update, (CASE WHEN (count(confidence_score)) = 0 THEN NULL ELSE sign(sum(confidence_score)) * sign(count(confidence_score)) * CAST((2 * 100 * abs(sum(confidence_score)) + abs(count(confidence_score))) // (2 * abs(count(confidence_score))) AS DOUBLE) / 100 END) AS avg_confidence
FROM scope GROUP BY company_name, insider_name, security_title
