from adweir.cli import main

main()
