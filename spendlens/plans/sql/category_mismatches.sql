SELECT invoice_cat, vendor_cat
FROM ${category_crosscheck}
WHERE lower(invoice_cat) <> lower(vendor_cat)
