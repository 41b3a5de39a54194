-- uses: apartment_job
SELECT * FROM apartment_job
