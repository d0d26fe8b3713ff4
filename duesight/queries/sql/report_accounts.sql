-- uses: base_accounts
SELECT * FROM base_accounts WHERE mobileno NOT IN ('0', 'nan')
