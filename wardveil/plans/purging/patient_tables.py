"""Application tables truncated by a purge, for exports that include more than the core tables."""

# Visits, orders, programs, appointments and other clinical records.
CLINICAL = """
    appointmentscheduling_appointment appointmentscheduling_appointment_request
    appointmentscheduling_appointment_status_history audit_log bed_patient_assignment_map
    cohort_member concept_proposal concept_proposal_tag_map conditions drug_order encounter
    encounter_provider episode episode_encounter episode_patient_program
    event_records_offset_marker note obs obs_relationship order_group orders patient
    patient_identifier patient_program patient_program_attribute patient_state relationship
    test_order visit visit_attribute
""".split()

# Patients and their samples, analyses and results.
LAB = """
    analysis analysis_qaevent analysis_storages analysis_users event_records_offset_marker note
    observation_history organization_contact patient patient_identity patient_occupation
    patient_patient_type patient_relations person_address referral referral_result
    report_external_export report_external_import result result_inventory result_signature sample
    sample_animal sample_environmental sample_human sample_item sample_newborn sample_organization
    sample_projects sample_qaevent sample_requester worksheet_analyte
""".split()

# Sales, purchases, invoices, payments, stock moves and customer details.
ERP = """
    account_analytic_line account_bank_statement_line account_bank_statement_line_move_rel
    account_invoice account_invoice_cancel account_invoice_confirm account_invoice_line
    account_invoice_line_tax account_invoice_refund account_invoice_tax account_move_line
    account_move_line_relation account_voucher account_voucher_line erp_document
    erp_sale_header erp_transfer_line event_records_offset_marker hr_analytic_timesheet
    ledger_journal_rel procurement_order
    purchase_invoice_rel purchase_order purchase_order_line purchase_order_line_invoice_rel
    purchase_order_taxe reconcile_account_rel res_partner_address res_partner_attributes
    res_partner_bank_type_field res_partner_category res_partner_res_partner_category_rel
    sale_make_invoice sale_order sale_order_group sale_order_invoice_rel sale_order_line
    sale_order_line_invoice_rel sale_order_line_make_invoice sale_order_line_property_rel
    sale_order_tax stock_inventory_move_rel stock_move stock_move_history_ids stock_move_split
    stock_move_split_lines stock_partial_move stock_partial_move_line stock_partial_picking
    stock_partial_picking_line stock_picking stock_return_picking_memory stock_warehouse_orderpoint
    validate_account_move
""".split()

BY_DATABASE = {"clinical": CLINICAL, "lab": LAB, "erp": ERP}
