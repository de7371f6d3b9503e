-- uses: phase_duration
SELECT id, printf('%s%d days %02d:%02d:%02d', if(duration_seconds < 0, '-', ''),
                  n // 86400, n % 86400 // 3600, n % 3600 // 60, n % 60) AS duration
FROM (SELECT *, abs(duration_seconds) AS n FROM phase_duration)
