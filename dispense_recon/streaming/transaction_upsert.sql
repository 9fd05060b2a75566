-- In the end the merged table holds the latest version of every transaction.
SELECT * FROM ${current_transactions}
