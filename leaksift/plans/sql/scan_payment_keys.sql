SELECT * FROM $category_findings('Payment Keys')
