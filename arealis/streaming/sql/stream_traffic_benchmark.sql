-- uses: traffic_benchmark
SELECT * FROM traffic_benchmark
