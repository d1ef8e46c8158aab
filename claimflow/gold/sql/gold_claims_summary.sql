WITH silver AS ${bronze_to_silver}
SELECT * FROM ${summary_rows}
