-- uses: report_rent_increase
SELECT * FROM report_rent_increase
