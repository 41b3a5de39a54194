-- uses: host_job
SELECT * FROM host_job
