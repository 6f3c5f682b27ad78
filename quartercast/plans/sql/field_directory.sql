-- uses: scoped_staff
SELECT DISTINCT email, chain FROM scoped_staff WHERE staff_kind = 'field'
