-- Information value of each model's score bins and its rank.
WITH l AS (SELECT model_name, score, label FROM holdout_scores WHERE label IS NOT NULL),
nn AS (SELECT * FROM l WHERE score IS NOT NULL),
dc AS (SELECT model_name, count(DISTINCT score) AS k FROM nn GROUP BY model_name),
cand AS (
  SELECT model_name, 20 AS b, quantile_cont(score, [1/20, 2/20, 3/20, 4/20, 5/20, 6/20, 7/20, 8/20, 9/20, 10/20, 11/20, 12/20, 13/20, 14/20, 15/20, 16/20, 17/20, 18/20, 19/20]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 19 AS b, quantile_cont(score, [1/19, 2/19, 3/19, 4/19, 5/19, 6/19, 7/19, 8/19, 9/19, 10/19, 11/19, 12/19, 13/19, 14/19, 15/19, 16/19, 17/19, 18/19]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 18 AS b, quantile_cont(score, [1/18, 2/18, 3/18, 4/18, 5/18, 6/18, 7/18, 8/18, 9/18, 10/18, 11/18, 12/18, 13/18, 14/18, 15/18, 16/18, 17/18]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 17 AS b, quantile_cont(score, [1/17, 2/17, 3/17, 4/17, 5/17, 6/17, 7/17, 8/17, 9/17, 10/17, 11/17, 12/17, 13/17, 14/17, 15/17, 16/17]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 16 AS b, quantile_cont(score, [1/16, 2/16, 3/16, 4/16, 5/16, 6/16, 7/16, 8/16, 9/16, 10/16, 11/16, 12/16, 13/16, 14/16, 15/16]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 15 AS b, quantile_cont(score, [1/15, 2/15, 3/15, 4/15, 5/15, 6/15, 7/15, 8/15, 9/15, 10/15, 11/15, 12/15, 13/15, 14/15]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 14 AS b, quantile_cont(score, [1/14, 2/14, 3/14, 4/14, 5/14, 6/14, 7/14, 8/14, 9/14, 10/14, 11/14, 12/14, 13/14]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 13 AS b, quantile_cont(score, [1/13, 2/13, 3/13, 4/13, 5/13, 6/13, 7/13, 8/13, 9/13, 10/13, 11/13, 12/13]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 12 AS b, quantile_cont(score, [1/12, 2/12, 3/12, 4/12, 5/12, 6/12, 7/12, 8/12, 9/12, 10/12, 11/12]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 11 AS b, quantile_cont(score, [1/11, 2/11, 3/11, 4/11, 5/11, 6/11, 7/11, 8/11, 9/11, 10/11]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 10 AS b, quantile_cont(score, [1/10, 2/10, 3/10, 4/10, 5/10, 6/10, 7/10, 8/10, 9/10]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 9 AS b, quantile_cont(score, [1/9, 2/9, 3/9, 4/9, 5/9, 6/9, 7/9, 8/9]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 8 AS b, quantile_cont(score, [1/8, 2/8, 3/8, 4/8, 5/8, 6/8, 7/8]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 7 AS b, quantile_cont(score, [1/7, 2/7, 3/7, 4/7, 5/7, 6/7]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 6 AS b, quantile_cont(score, [1/6, 2/6, 3/6, 4/6, 5/6]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 5 AS b, quantile_cont(score, [1/5, 2/5, 3/5, 4/5]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 4 AS b, quantile_cont(score, [1/4, 2/4, 3/4]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 3 AS b, quantile_cont(score, [1/3, 2/3]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 2 AS b, quantile_cont(score, [1/2]) AS e FROM nn GROUP BY model_name
  UNION ALL
  SELECT model_name, 0 AS b, [quantile_cont(score, 0.5)] AS e FROM nn GROUP BY model_name
), ok AS (SELECT * FROM cand WHERE b = 0 OR len(list_distinct(e)) = len(e)),
cb AS (
  SELECT ok.model_name, ok.b, len(list_filter(ok.e, lambda x: x < nn.score)) AS bin, nn.label
  FROM ok JOIN nn ON ok.model_name = nn.model_name
), cs AS (
  SELECT model_name, b, bin, count(CASE WHEN label = 1 THEN 1 END) AS ev, count(CASE WHEN label <> 1 THEN 1 END) AS ne
  FROM cb GROUP BY model_name, b, bin
), rates AS (
  SELECT model_name, b, count(*) AS nbins, list(ev / (ev + ne) ORDER BY bin) AS r FROM cs GROUP BY model_name, b
), mono AS (
  SELECT model_name, b FROM rates
  WHERE b > 0 AND nbins = b AND len(list_distinct(r)) = b AND (r = list_sort(r) OR r = list_reverse_sort(r))
), pick AS (
  SELECT dc.model_name, coalesce(max(mono.b), 0) AS b FROM dc LEFT JOIN mono ON dc.model_name = mono.model_name
  WHERE dc.k > 5 GROUP BY dc.model_name
), edge_bins AS (
  SELECT ok.model_name, g.bin,
         CASE WHEN g.bin > 0 THEN ok.e[g.bin] END AS lower,
         CASE WHEN g.bin < len(ok.e) THEN ok.e[g.bin + 1] END AS upper,
         coalesce(cs.ev, 0) AS events, coalesce(cs.ne, 0) AS non_events
  FROM pick JOIN ok ON pick.model_name = ok.model_name AND pick.b = ok.b
  CROSS JOIN LATERAL (SELECT unnest(range(0, len(ok.e) + 1)) AS bin) g
  LEFT JOIN cs ON cs.model_name = ok.model_name AND cs.b = ok.b AND cs.bin = g.bin
), value_bins AS (
  SELECT nn.model_name, CAST(dense_rank() OVER (PARTITION BY nn.model_name ORDER BY nn.score) - 1 AS BIGINT) AS bin,
         nn.score AS lower, nn.score AS upper,
         count(CASE WHEN nn.label = 1 THEN 1 END) AS events, count(CASE WHEN nn.label <> 1 THEN 1 END) AS non_events
  FROM nn JOIN dc ON nn.model_name = dc.model_name WHERE dc.k <= 5 GROUP BY nn.model_name, nn.score
), null_bins AS (
  SELECT model_name, -1 AS bin, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper,
         count(CASE WHEN label = 1 THEN 1 END) AS events, count(CASE WHEN label <> 1 THEN 1 END) AS non_events
  FROM l WHERE score IS NULL GROUP BY model_name
), bins AS (
  SELECT model_name, bin, lower, upper, events, non_events FROM edge_bins
  UNION ALL SELECT model_name, bin, lower, upper, events, non_events FROM value_bins
  UNION ALL SELECT model_name, bin, lower, upper, events, non_events FROM null_bins
), tot AS (SELECT model_name, sum(events) AS te, sum(non_events) AS tn FROM bins GROUP BY model_name),
woe AS (
  SELECT bins.*, CASE WHEN bins.events = 0 OR bins.non_events = 0 OR tot.te = 0 OR tot.tn = 0 THEN 0.0
                      ELSE ln((bins.events / tot.te) / (bins.non_events / tot.tn)) END AS woe,
         CASE WHEN tot.te > 0 THEN bins.events / tot.te ELSE 0.0 END AS se,
         CASE WHEN tot.tn > 0 THEN bins.non_events / tot.tn ELSE 0.0 END AS sn
  FROM bins JOIN tot ON bins.model_name = tot.model_name
), iv AS (SELECT model_name, sum((se - sn) * woe) AS iv FROM woe GROUP BY model_name)
SELECT model_name, iv, CAST(row_number() OVER (ORDER BY iv DESC, model_name) AS INT) AS rank FROM iv
