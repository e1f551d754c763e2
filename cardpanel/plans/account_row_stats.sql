-- Average and sample spread of the six bills and average payment per sheet row.
SELECT id,
       list_avg(list_filter([bill_amt1, bill_amt2, bill_amt3, bill_amt4, bill_amt5, bill_amt6],
                            lambda x: x IS NOT NULL)) AS avg_bill,
       list_stddev_samp(list_filter([bill_amt1, bill_amt2, bill_amt3, bill_amt4, bill_amt5, bill_amt6],
                                    lambda x: x IS NOT NULL)) AS std_bill,
       list_avg(list_filter([pay_amt1, pay_amt2, pay_amt3, pay_amt4, pay_amt5, pay_amt6],
                            lambda x: x IS NOT NULL)) AS avg_pay
FROM accounts
