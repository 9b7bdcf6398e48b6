WITH matrix AS (SELECT start_position, finish_position, count(*) AS results FROM race_results GROUP BY ALL)
SELECT start_position, a.finish_position, a.results, a.results / sum(b.results) AS share,
       sum(b.results) FILTER (b.finish_position <= a.finish_position) / sum(b.results) AS share_or_better
FROM matrix a JOIN matrix b USING (start_position)
GROUP BY start_position, a.finish_position, a.results
